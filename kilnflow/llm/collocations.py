"""Phrases whose words occur together more often than apart, counted with weighted automata.

A shard of texts becomes an acyclic automaton: its states are the beginnings
of the shard's word sequences, and each path ends with the number of places
that start with it.  The automaton is built from the sorted sequences, each of
which adds only the states past its common beginning with the one before.
All automata are cut at the same paths into ranges of beginnings; each range
is united in a task of its own, where equal paths add up their weights.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kilnflow.session import new_work_dir

WORD, BLANK, STOP = 0, 1, 2
KINDS = np.array([STOP if b in b".,;:!?\n\x0b\x0c\r" else BLANK if b in b" \t" else WORD for b in range(256)], np.uint8)
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)

AUTOMATON = "vocabulary binary, weights binary, arcs array<struct<states:binary,words:binary>>"

#: An automaton takes megabytes, and Parquet holds a row group in memory, both writing and reading.
#: Unless its size is checked after every row, a group gets a hundred of them.
SMALL_ROW_GROUPS = {
    "parquet.block.size": 16_000_000,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
}


@dataclass
class Automaton:
    """Sorted word sequences (paths) of at most ``width`` words with weights.

    ``paths`` has a row per path; word k of the sorted ``vocabulary`` is
    written k + 1, and 0 fills the places after the last word.
    """

    vocabulary: list[bytes]
    paths: np.ndarray
    weights: np.ndarray

    @staticmethod
    def of(vocabulary: list[bytes], paths: np.ndarray, weights: np.ndarray) -> Automaton:
        """Sort the paths and add up the weights of equal ones."""
        digits = []
        for column in paths.T[::-1]:
            digits.append(column.astype(np.uint16))
            if len(vocabulary) > 0xFFFF:
                digits.append((column >> 16).astype(np.uint16))
        order = np.lexsort(digits) if len(paths) else np.zeros(0, np.int64)
        paths = paths[order]
        fresh = np.flatnonzero(_new_states(paths)[:, -1])
        return Automaton(vocabulary, paths[fresh], np.add.reduceat(weights[order], fresh) if len(fresh) else weights[:0])

    def place(self, key: list[bytes]) -> int:
        """How many paths come before ``key``."""
        low, high = 0, len(self.paths)
        for column, word in zip(self.paths.T, key, strict=False):
            number = bisect_left(self.vocabulary, word)
            here = column[low:high]
            if number == len(self.vocabulary) or self.vocabulary[number] != word:
                return low + int(np.searchsorted(here, number + 1, "left"))
            low, high = low + int(np.searchsorted(here, number + 1, "left")), low + int(
                np.searchsorted(here, number + 1, "right")
            )
        return low

    def key(self, path: int) -> list[bytes]:
        return [self.vocabulary[w - 1] for w in self.paths[path].tolist() if w]

    def part(self, begin: int, end: int) -> Automaton:
        """The paths from ``begin`` to before ``end``, with their own words alone."""
        paths = self.paths[begin:end]
        used = np.zeros(len(self.vocabulary) + 1, bool)
        used[paths] = True
        used[0] = False
        number = np.cumsum(used)
        number[0] = 0
        words = [self.vocabulary[w] for w in np.flatnonzero(used[1:]).tolist()]
        return Automaton(words, number[paths].astype(np.uint32), self.weights[begin:end])

    def packed(self) -> dict:
        """Only the states that a path does not share with the one before."""
        fresh = _new_states(self.paths)
        word = np.min_scalar_type(len(self.vocabulary))
        arcs = [
            {"states": np.packbits(new).tobytes(), "words": column[new].astype(word).tobytes()}
            for new, column in zip(fresh.T, self.paths.T, strict=True)
        ]
        weights = self.weights.astype(np.min_scalar_type(self.weights.max(initial=0)))
        return {"vocabulary": b" ".join(self.vocabulary), "weights": weights.tobytes(), "arcs": arcs}

    @staticmethod
    def unpacked(row: dict) -> Automaton:
        n = int(np.unpackbits(np.frombuffer(row["arcs"][-1]["states"], np.uint8)).sum())
        vocabulary = bytes(row["vocabulary"]).split(b" ") if row["vocabulary"] else []
        word = np.min_scalar_type(len(vocabulary))
        paths = np.empty((n, len(row["arcs"])), np.uint32)
        for column, arc in zip(paths.T, row["arcs"], strict=True):
            new = np.unpackbits(np.frombuffer(arc["states"], np.uint8), count=n)
            column[:] = np.frombuffer(arc["words"], word)[np.cumsum(new) - 1]
        weights = np.frombuffer(row["weights"], f"u{len(row['weights']) // n}" if n else np.uint8)
        return Automaton(vocabulary, paths, weights.astype(np.int64))

    @staticmethod
    def union(parts: list[Automaton]) -> Automaton:
        """One automaton with the paths of all parts; weights of equal paths are summed."""
        vocabulary = sorted(set().union(*(p.vocabulary for p in parts)))
        number = {word: k + 1 for k, word in enumerate(vocabulary)}
        paths = [np.array([0, *(number[w] for w in p.vocabulary)], np.uint32)[p.paths] for p in parts]
        return Automaton.of(vocabulary, np.concatenate(paths), np.concatenate([p.weights for p in parts]))

    def common_beginnings(self, least: int) -> Iterator[tuple[bytes, int, int]]:
        """(phrase, words, weight) of every state with the weight ``least``, and of the outermost states of each depth.

        Paths before and after this automaton can share only those, so the
        weight of any other state is final.
        """
        fresh = _new_states(self.paths)
        for depth in range(1, self.paths.shape[1] + 1):
            first = np.flatnonzero(fresh[:, depth - 1])
            weights = np.add.reduceat(self.weights, first)
            wanted = weights >= least
            wanted[[0, -1]] = True
            for path, weight in zip(first[wanted].tolist(), weights[wanted].tolist(), strict=True):
                words = self.paths[path, :depth].tolist()
                if words[-1]:
                    yield b" ".join(self.vocabulary[w - 1] for w in words), depth, weight


def _new_states(paths: np.ndarray) -> np.ndarray:
    """For each path and depth: whether the state there is not on the path before."""
    fresh = np.ones(paths.shape, bool)
    fresh[1:] = paths[1:] != paths[:-1]
    return np.logical_or.accumulate(fresh, axis=1)


def shard_automaton(texts: pa.Array, width: int) -> Automaton:
    """The automaton of all word sequences of ``width`` words, or fewer where a piece of text ends."""
    data = np.frombuffer(b"".join(texts.to_pylist()), np.uint8)
    begins = np.append(0, np.cumsum(pc.binary_length(texts).to_numpy()))[:-1]
    kinds = KINDS[data]
    inside = kinds == WORD
    starting = inside.copy()
    starting[1:] &= ~inside[:-1]
    begins = begins[begins < len(data)]
    starting[begins] = inside[begins]
    starts = np.flatnonzero(starting)
    if not len(starts):
        return Automaton([], np.zeros((0, width), np.uint32), np.zeros(0, np.int64))
    # Words end to end, as Arrow keeps them.
    letters = np.cumsum(inside, dtype=np.int32 if len(data) < 2**31 else np.int64)
    offsets = np.append(letters[starts] - 1, letters[-1]).astype(np.int64)
    words = pa.Array.from_buffers(
        pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(LOWER[data[inside]])]
    ).dictionary_encode()
    order = pc.array_sort_indices(words.dictionary).to_numpy()
    number = np.empty(len(order) + 1, np.uint32)
    number[order] = np.arange(1, len(order) + 1)
    codes = number[words.indices.to_numpy()]
    # A piece ends at a stop or with its text.
    stops = np.sort(np.concatenate([np.flatnonzero(kinds == STOP), begins]))
    piece = np.searchsorted(stops, starts, "right")
    ends = np.flatnonzero(np.append(piece[1:] != piece[:-1], True)) + 1
    left = np.repeat(ends, np.diff(ends, prepend=0)) - np.arange(len(codes))
    paths = np.zeros((len(codes), width), np.uint32)
    for k in range(min(width, len(codes))):
        paths[: len(codes) - k, k] = np.where(left[: len(codes) - k] > k, codes[k:], 0)
    return Automaton.of(words.dictionary.take(order).to_pylist(), paths, np.ones(len(paths), np.int64))


def _shards(batches: Iterable[pa.RecordBatch], width: int, shard_bytes: int, step: int) -> Iterator[pa.RecordBatch]:
    """One row per shard; every ``step``-th path is offered as a bound of the ranges."""
    waiting: dict[str, list[pa.Array]] = {}
    sizes: dict[str, int] = {}

    def shard(group: str) -> pa.RecordBatch:
        automaton = shard_automaton(pa.concat_arrays(waiting.pop(group)), width)
        sizes.pop(group)
        bounds = [automaton.key(k) for k in range(step // 2, len(automaton.paths), step)]
        row = {"grp": group, "n": int(automaton.weights.sum()), "paths": len(automaton.paths), "bounds": bounds}
        return _batch([row | automaton.packed()], SHARD_TYPES)

    for batch in batches:
        for group in pc.unique(batch["grp"]).to_pylist():
            texts = batch["text"].filter(pc.equal(batch["grp"], group))
            stops = np.cumsum(pc.binary_length(texts).to_numpy().astype(np.int64))
            begin = 0
            while begin < len(texts):
                room = shard_bytes - sizes.get(group, 0) + (stops[begin - 1] if begin else 0)
                end = max(begin + 1, int(np.searchsorted(stops, room, "right")))
                waiting.setdefault(group, []).append(texts.slice(begin, end - begin))
                sizes[group] = sizes.get(group, 0) + int(stops[end - 1] - (stops[begin - 1] if begin else 0))
                begin = end
                if sizes[group] >= shard_bytes or end < len(texts):
                    yield shard(group)
        # Many small groups are held together no longer than one large group.
        if sum(sizes.values()) > 2 * shard_bytes:
            for group in list(waiting):
                yield shard(group)
    for group in list(waiting):
        yield shard(group)


_ARCS = pa.list_(pa.struct([("states", pa.binary()), ("words", pa.binary())]))
_PACKED = [("vocabulary", pa.binary()), ("weights", pa.binary()), ("arcs", _ARCS)]
SHARD_TYPES = pa.schema(
    [("grp", pa.string()), ("n", pa.int64()), ("paths", pa.int64()), ("bounds", pa.list_(pa.list_(pa.binary()))), *_PACKED]
)
PART_TYPES = pa.schema([("range", pa.int64()), ("grp", pa.string()), *_PACKED])


def _batch(rows: list[dict], types: pa.Schema) -> pa.RecordBatch:
    # Arrow keeps freed memory for itself unless told otherwise; shards leave much of it.
    pa.default_memory_pool().release_unused()
    return pa.RecordBatch.from_pylist(rows, schema=types)


def _cut(batches: Iterable[pa.RecordBatch], bounds: list[tuple[str, list[bytes]]]) -> Iterator[pa.RecordBatch]:
    """Cut each shard at the bounds; range k holds the paths from bound k-1 to before bound k."""
    for batch in batches:
        for k in range(len(batch)):
            automaton = Automaton.unpacked(row := batch.slice(k, 1).to_pylist()[0])
            row = {"grp": row["grp"]}
            places = [automaton.place(key) if g == row["grp"] else len(automaton.paths) * (g > row["grp"]) for g, key in bounds]
            cuts = [0, *places, len(automaton.paths)]
            for number, (begin, end) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
                if begin < end:
                    head = {"range": number, "grp": row["grp"]}
                    yield _batch([head | automaton.part(begin, end).packed()], PART_TYPES)


def _united(frame: pd.DataFrame, least: int) -> pd.DataFrame:
    found = []
    for group, rows in frame.groupby("grp"):
        parts = [Automaton.unpacked(row) for row in rows.to_dict("records")]
        found += [(group, *state) for state in Automaton.union(parts).common_beginnings(least)]
    return pd.DataFrame(found, columns=["grp", "phrase", "size", "f"])


def phrase_counts(
    docs: DataFrame, group: Column, text_col: str, width: int, least: int, shard_bytes: int, range_paths: int
) -> tuple[DataFrame, DataFrame]:
    """(all phrases of at most ``width`` words that a group holds ``least`` times, the number of words of each group)."""
    spark = docs.sparkSession
    work = new_work_dir(spark, "collocations")
    texts = docs.select(group.cast("string").alias("grp"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    ddl = f"grp string, n bigint, paths bigint, bounds array<array<binary>>, {AUTOMATON}"
    texts.mapInArrow(partial(_shards, width=width, shard_bytes=shard_bytes, step=max(1, range_paths // 256)), ddl).write.options(
        compression="zstd", **SMALL_ROW_GROUPS
    ).parquet(f"{work}/shards")
    shards = spark.read.parquet(f"{work}/shards")
    ranges = -(-(shards.agg(F.sum("paths")).first()[0] or 1) // range_paths)
    # Like a range-partitioned sort: one bound for each range comes to the driver, taken from evenly spaced paths.
    offered = shards.select("grp", F.explode("bounds").alias("key")).repartitionByRange(ranges, "grp", "key")
    lowest = offered.groupBy(F.spark_partition_id()).agg(F.min(F.struct("grp", "key")).alias("bound")).select("bound.*")
    bounds = sorted((b["grp"], [bytes(word) for word in b["key"]]) for b in lowest.collect())[1:]
    parts = shards.select("grp", "vocabulary", "weights", "arcs").mapInArrow(
        partial(_cut, bounds=bounds), f"range bigint, grp string, {AUTOMATON}"
    )
    united = parts.groupBy("range").applyInPandas(
        lambda frame: _united(frame, least), "grp string, phrase binary, size int, f bigint"
    )
    counted = united.groupBy("grp", F.col("phrase").cast("string").alias("phrase"), "size").agg(F.sum("f").alias("f"))
    counted.where(F.col("f") >= least).write.parquet(f"{work}/phrases")
    return spark.read.parquet(f"{work}/phrases"), shards.groupBy("grp").agg(F.sum("n").alias("n"))


def collocations(
    docs: DataFrame,
    group_col: str = "lang",
    text_col: str = "text",
    longest: int = 5,
    least: int = 100,
    top: int = 2000,
    shard_bytes: int = 4_000_000,
    range_paths: int = 1_000_000,
) -> DataFrame:
    """The ``top`` phrases of 2 to ``longest`` words in each group by how much likelier they are than their parts.

    Texts are lower-cased (A-Z), cut into pieces at ``.,;:!?`` and line ends,
    and these into words at spaces and tabs.  A phrase counts wherever its
    words follow each other in a piece, overlaps included; phrases that occur
    fewer than ``least`` times are left out.  Its score is the smallest
    ``floor(1000 * a * n / (l * r))`` of all ways to cut it in two: ``a``
    counts the phrase, ``l`` and ``r`` its parts, and ``n`` all words of the
    group.  A phrase is dropped if a longer one that contains it is as
    frequent.

    Rows without group belong to ``und``.  NULL and empty texts have no
    words.  Ties are ordered by frequency, then by the phrase's UTF-8 bytes.
    ``shard_bytes`` of text make one automaton, and about ``range_paths`` paths
    are united in a task; the result is the same for any sizes.
    Returns (group, rank, phrase, a, l, r, n, score).
    """
    group = F.coalesce(F.col(group_col).cast("string"), F.lit("und"))
    phrases, totals = phrase_counts(docs, group, text_col, longest, least, shard_bytes, range_paths)
    words = F.split("phrase", " ")
    whole = phrases.where("size > 1").select("grp", "phrase", "size", F.col("f").alias("a"), words.alias("words"))

    # Both parts of a frequent phrase are frequent, so their counts are among the phrases.
    def part(name: str, count: str) -> DataFrame:
        return phrases.select("grp", F.col("phrase").alias(name), F.col("f").alias(count))

    cuts = whole.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k")).select(
        "grp", "phrase", "a", "k",
        F.array_join(F.slice("words", 1, F.col("k")), " ").alias("head"),
        F.array_join(F.slice("words", F.col("k") + 1, F.col("size")), " ").alias("tail"),
    )
    exact = {c: F.col(c).cast("decimal(38,0)") for c in "alrn"}
    # 38 digits hold these products for up to 10^17 words.
    cuts = cuts.join(part("head", "l"), ["grp", "head"]).join(part("tail", "r"), ["grp", "tail"]).join(totals, "grp")
    scored = cuts.select("grp", "phrase", "a", "k", "l", "r", "n", _whole_quotient(1000 * exact["a"] * exact["n"], exact["l"] * exact["r"]))
    best = scored.groupBy("grp", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    inner = whole.where("size > 2").select("grp", "a", "words", "size", F.explode(F.sequence(F.lit(2), F.col("size") - 1)).alias("m"))
    inner = inner.select("grp", "a", "words", "m", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("m") + 1)).alias("at"))
    longer = inner.groupBy("grp", F.array_join(F.slice("words", F.col("at"), F.col("m")), " ").alias("phrase")).agg(
        F.max("a").alias("longer")
    )
    kept = best.join(longer, ["grp", "phrase"], "left").where("longer IS NULL OR longer < a")
    order = Window.partitionBy("grp").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select(
        F.col("grp").alias(group_col), F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"
    )


def _whole_quotient(dividend: Column, divisor: Column) -> Column:
    """The whole part of an exact decimal quotient."""
    return F.call_function("div", dividend, divisor).alias("score")
