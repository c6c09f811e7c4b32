"""Token ids of whole corpora in compressed files that can be read from any place on.

The ids of all documents form one long sequence in ascending order of their
document ids.  It is stored in blocks, each compressed by a grammar of its
own: pairs of ids that recur are replaced by new symbols, and these by
further ones.  Every rule's expansion length is stored with it, so a reader
finds a position without decoding what comes before.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import cache, partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kilnflow.operators.running import running_sum

BLOCKS = pa.schema(
    [
        ("block", pa.int64()),
        ("doc_ids", pa.list_(pa.int64())),
        ("doc_tokens", pa.list_(pa.int64())),
        ("n_tokens", pa.int64()),
        ("first_symbol", pa.int64()),
        ("rules", pa.binary()),
        ("expansions", pa.binary()),
        ("sequence", pa.binary()),
    ]
)
BLOCK_DDL = (
    "block bigint, doc_ids array<bigint>, doc_tokens array<bigint>, n_tokens bigint, "
    "first_symbol bigint, rules binary, expansions binary, sequence binary"
)
#: Text bytes in a block; a longer text has a block to itself.
BLOCK_BYTES = 8_000_000
#: A pair is worth a rule if it occurs so often.
FEWEST_PAIRS = 16
#: Words whose ids a Python worker remembers.
REMEMBERED = 400_000
#: A word and the marks after it.  Marks after other marks belong together, and special tokens have a "<".
MARKED = r"^(?P<stem>[^<]*[\pL\pN])(?P<marks>[.,;:!?*$%&#]+)$"


def joined(flat: np.ndarray, sizes: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """The chosen pieces of ``flat``, which holds pieces of the given sizes, one after the other."""
    lengths = sizes[chosen]
    shift = (np.cumsum(sizes) - sizes)[chosen] - np.cumsum(lengths) + lengths
    return flat[np.repeat(shift, lengths) + np.arange(int(lengths.sum()))]


class WordEncoder:
    """Ids of single words, for tokenizers that drop white space and split letters from marks.

    With such a tokenizer a text's ids are those of its words in turn, and
    each distinct word needs to be encoded only once.  The known words are an
    Arrow array; ``flat`` and ``sizes`` hold their ids, one word after the other.
    """

    def __init__(self, tokenizer_json: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.first_free = self.tokenizer.get_vocab_size(with_added_tokens=True)
        normalizer = self.tokenizer.normalizer
        self.folds_case = normalizer is not None and normalizer.normalize_str("AZ") == "az"
        self._forget()

    def _forget(self) -> None:
        self.known, self.flat, self.sizes = pa.array([], pa.string()), np.zeros(0, np.uint32), np.zeros(0, np.int64)

    def ids(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(all ids, ids per word); marks at the end of a word are encoded apart from it."""
        if len(self.known) > REMEMBERED:
            self._forget()
        split = pc.extract_regex(words, MARKED)
        stems, marks = pc.coalesce(pc.struct_field(split, 0), words), pc.fill_null(pc.struct_field(split, 1), "")
        parts = pa.concat_arrays([pc.ascii_lower(stems) if self.folds_case else stems, marks]).dictionary_encode()
        self._learn(parts.dictionary.filter(pc.invert(pc.is_in(parts.dictionary, self.known))))
        place = pc.index_in(parts.dictionary, self.known).to_numpy()[parts.indices.to_numpy()]
        both = place.reshape(2, -1).T
        return joined(self.flat, self.sizes, both.ravel()), self.sizes[both].sum(axis=1)

    def _learn(self, new: pa.Array) -> None:
        # Lower-case ASCII letters need no normalising or splitting; they go straight to the tokenizer's model.
        plain = pc.match_substring_regex(new, "^[a-z]+$")
        tokenize = self.tokenizer.model.tokenize
        found = [[token.id for token in tokenize(word)] for word in new.filter(plain).to_pylist()]
        other = new.filter(pc.invert(plain))
        found += [e.ids for e in self.tokenizer.encode_batch_fast(other.to_pylist(), add_special_tokens=False)]
        self.known = pa.concat_arrays([self.known, new.filter(plain), other])
        self.flat = np.append(self.flat, np.fromiter(chain.from_iterable(found), np.uint32))
        self.sizes = np.append(self.sizes, np.fromiter(map(len, found), np.int64, len(found)))


@cache
def _encoder(tokenizer_json: str) -> WordEncoder:
    return WordEncoder(tokenizer_json)


def encode_texts(encoder: WordEncoder, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """(all ids, ids per text); ``end_id`` follows the ids of each text."""
    split = pc.ascii_split_whitespace(texts)
    words = split.flatten().dictionary_encode()
    flat, sizes = encoder.ids(words.dictionary)
    flat, sizes = np.append(flat, np.uint32(end_id)), np.append(sizes, 1)
    ends = split.offsets.to_numpy().astype(np.int64)
    ends = ends[1:] - ends[0] + np.arange(len(texts))
    codes = np.full(len(words) + len(texts), len(sizes) - 1)
    inside = np.ones(len(codes), bool)
    inside[ends] = False
    codes[inside] = words.indices.to_numpy()
    return joined(flat, sizes, codes), np.diff(np.cumsum(sizes[codes])[ends], prepend=0)


def compress(ids: np.ndarray, first_symbol: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Re-Pair: (sequence, rules, expansion length of each rule).

    Symbol ``first_symbol + k`` stands for the two symbols of rule k.  A round
    replaces all pairs that are at least a quarter as frequent as the most
    frequent one, from left to right where they overlap, and counts again,
    until no pair occurs ``FEWEST_PAIRS`` times.
    """
    sequence = ids.astype(np.uint64)
    rules, sizes = np.zeros((0, 2), np.uint64), np.zeros(0, np.int64)
    while len(sequence) > 1:
        keys = sequence[:-1] << np.uint64(32) | sequence[1:]
        ordered = np.sort(keys)
        first = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
        counts = np.diff(first, append=len(keys))
        if counts.max() < FEWEST_PAIRS:
            break
        pairs = ordered[first[counts >= max(FEWEST_PAIRS, counts.max() // 4)]]
        # Most keys fall into slots that no frequent pair has; only the others are looked up.
        slots = np.zeros(1 << 20, bool)
        slots[_slot(pairs)] = True
        at = np.flatnonzero(slots[_slot(keys)])
        which = np.minimum(np.searchsorted(pairs, keys[at]), len(pairs) - 1)
        same = pairs[which] == keys[at]
        at, which = at[same], which[same]
        # Of pairs that overlap in a row, every other one is replaced.
        place = np.arange(len(at))
        row = np.maximum.accumulate(np.where(np.append(True, at[1:] != at[:-1] + 1), place, 0))
        alternate = (place - row) % 2 == 0
        at, which = at[alternate], which[alternate]
        uses = np.bincount(which, minlength=len(pairs))
        used = np.flatnonzero(uses)
        number = np.cumsum(uses > 0) - 1 + first_symbol + len(rules)
        new = np.stack([pairs[used] >> np.uint64(32), pairs[used] & np.uint64(0xFFFFFFFF)], axis=1)
        sizes = np.append(sizes, _lengths(new, sizes, first_symbol).sum(axis=1))
        rules = np.concatenate([rules, new])
        sequence[at] = number[which]
        sequence = np.delete(sequence, at + 1)
    return sequence.astype(np.uint32), rules.astype(np.uint32), sizes


def _slot(keys: np.ndarray) -> np.ndarray:
    return (keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(44)


def _lengths(symbols: np.ndarray, sizes: np.ndarray, first_symbol: int) -> np.ndarray:
    """How many ids each symbol stands for."""
    out = np.ones(symbols.shape, np.int64)
    ruled = symbols >= first_symbol
    out[ruled] = sizes[symbols[ruled].astype(np.int64) - first_symbol]
    return out


def decompress(
    sequence: np.ndarray, rules: np.ndarray, sizes: np.ndarray, first_symbol: int, begin: int, end: int
) -> np.ndarray:
    """The ids from ``begin`` to before ``end``; only the symbols that cover them are expanded."""
    lengths = _lengths(sequence, sizes, first_symbol)
    stops = np.cumsum(lengths)
    first, last = np.searchsorted(stops, begin, "right"), np.searchsorted(stops, end, "left")
    before = int(stops[first - 1]) if first else 0
    ids = sequence[first : last + 1]
    while (ruled := ids >= first_symbol).any():
        at = np.flatnonzero(ruled) + np.arange(int(ruled.sum()))
        pairs = rules[ids[ruled].astype(np.int64) - first_symbol]
        ids = np.repeat(ids, 1 + ruled)
        ids[at], ids[at + 1] = pairs[:, 0], pairs[:, 1]
    return ids[begin - before : end - before]


def _by_bytes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        stops = np.cumsum(pc.binary_length(batch["text"]).to_numpy().astype(np.int64))
        begin = 0
        while begin < len(batch):
            before = stops[begin - 1] if begin else 0
            end = max(begin + 1, int(np.searchsorted(stops, before + BLOCK_BYTES, "right")))
            yield batch.slice(begin, end - begin)
            begin = end


def _blocks(batches: Iterable[pa.RecordBatch], tokenizer_json: str, end_id: int) -> Iterator[pa.RecordBatch]:
    encoder = _encoder(tokenizer_json)
    # Partitions are ranges of document ids, so their numbers put the blocks in order.
    number = TaskContext.get().partitionId() << 32
    for batch in _by_bytes(batches):
        ids, doc_tokens = encode_texts(encoder, batch["text"], end_id)
        first_symbol = max(encoder.first_free, end_id + 1)
        sequence, rules, sizes = compress(ids, first_symbol)
        row = [number, batch["id"].to_pylist(), doc_tokens, len(ids), first_symbol]
        row += [rules.tobytes(), sizes.tobytes(), sequence.tobytes()]
        yield pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, BLOCKS, strict=True)], schema=BLOCKS)
        number += 1


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Encode every whole text and write the ids of all documents, in ascending order of ``id_col``, to ``path``.

    ``tokenizer_file`` is a JSON file of the tokenizers library on the
    submitting machine.  Its tokenizer must drop white space and split marks
    from letters (see :class:`WordEncoder`).  ``end_id`` follows each document.

    A NULL text is empty and has the end id alone.  Rows without id come
    first; rows with the same id are ordered by a hash of their texts.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer_json = file.read()
    text = F.coalesce(F.col(text_col), F.lit(""))
    ordered = docs.select(F.col(id_col).cast("bigint").alias("id"), text.alias("text"), F.xxhash64(text).alias("tie"))
    ordered = ordered.repartitionByRange("id", "tie").sortWithinPartitions("id", "tie").select("id", "text")
    blocks = ordered.mapInArrow(partial(_blocks, tokenizer_json=tokenizer_json, end_id=end_id), BLOCK_DDL)
    blocks.write.parquet(f"{path}/blocks")
    stored = docs.sparkSession.read.parquet(f"{path}/blocks").select("block", "n_tokens")
    ends = running_sum(stored, ["block"], "n_tokens", "stop")
    ends.select("block", (F.col("stop") - F.col("n_tokens")).alias("start")).write.parquet(f"{path}/starts")


def _stored_blocks(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(f"{path}/blocks").join(spark.read.parquet(f"{path}/starts"), "block")


def _grammar(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    sequence, rules = np.frombuffer(row["sequence"], np.uint32), np.frombuffer(row["rules"], np.uint32)
    return sequence, rules.reshape(-1, 2), np.frombuffer(row["expansions"], np.int64), row["first_symbol"]


def _documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for k in range(len(batch)):
            row = batch.slice(k, 1).to_pylist()[0]
            ids = decompress(*_grammar(row), 0, row["n_tokens"]).astype("<u4")
            tokens = np.array(row["doc_tokens"], np.int64)
            stops = np.cumsum(tokens)
            # The ids of all documents lie end to end already, as Arrow keeps binary values.
            offsets = pa.py_buffer(np.append(0, 4 * stops).astype(np.int64))
            own = pa.Array.from_buffers(pa.large_binary(), len(stops), [None, offsets, pa.py_buffer(ids)])
            columns = [row["doc_ids"], row["start"] + stops - tokens, tokens]
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(c, pa.int64()) for c in columns), own.cast(pa.binary())], ["doc_id", "start", "n_tokens", "ids"]
            )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """All documents of :func:`write_token_files`: doc_id, start, n_tokens, ids.

    ``start`` counts the ids of all documents before this one, ``n_tokens``
    includes the end id, and ``ids`` are little-endian unsigned 32-bit integers.
    """
    return _stored_blocks(spark, path).mapInArrow(
        _documents, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


def read_token_range(spark: SparkSession, path: str, begin: int, end: int) -> DataFrame:
    """The ids at positions ``begin`` to before ``end`` of the whole sequence: (start, ids), one row per block.

    Other blocks are not decoded, and of these only the rules that the range touches.
    """

    def parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                first = max(begin, row["start"])
                last = min(end, row["start"] + row["n_tokens"])
                ids = decompress(*_grammar(row), first - row["start"], last - row["start"])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([first]), pa.array([ids.astype("<u4").tobytes()], pa.binary())], ["start", "ids"]
                )

    touched = (F.col("start") < end) & (F.col("start") + F.col("n_tokens") > begin)
    blocks = _stored_blocks(spark, path).where(touched).drop("doc_ids", "doc_tokens")
    return blocks.mapInArrow(parts, "start bigint, ids binary")
