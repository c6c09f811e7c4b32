"""A hidden Markov language model trained on, and applied to, whole tables of text."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import repeat
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kilnflow.llm.words import in_slices, lower_words, utf8
from kilnflow.session import new_work_dir

#: Closes every text; no word is empty.
END = b""
#: Texts are cut into chunks of so many tokens, which all advance together.
CHUNK = 256
#: Encoded text that is worked on at once, a million tokens; more per step means fewer steps.
SLICE_BYTES = 4_000_000
#: Frequent words whose company tells the states apart before the first iteration.
SEED_WORDS = 256


@dataclass(frozen=True)
class Markov:
    """Hidden states: where texts start, how they move, and which symbols (in rows) they emit."""

    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray


def ending(word: bytes, endings: int) -> int:
    """The group of a rare word: its last characters, hashed."""
    return crc32(word[-4:]) % endings


@dataclass(frozen=True)
class Texts:
    """Symbols of several texts end to end, and the chunks they are cut into, longest first."""

    symbols: np.ndarray
    first: np.ndarray  # where each text begins
    begin: np.ndarray  # where each chunk begins
    size: np.ndarray
    rows: np.ndarray  # number of chunks longer than t, for each t
    steps: list[np.ndarray]  # the chunks that come first, second, ... in their text

    @classmethod
    def of(cls, parts: list[np.ndarray]) -> Texts:
        sizes = np.array([len(p) for p in parts])
        first = np.cumsum(sizes) - sizes
        count = -(-sizes // CHUNK)
        text = np.repeat(np.arange(len(parts)), count)
        nth = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
        size = np.minimum(CHUNK, sizes[text] - nth * CHUNK)
        order = np.argsort(-size, kind="stable")
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        # Chunk number k of every text that has it; texts with most chunks come first throughout.
        texts = np.argsort(-count, kind="stable")
        at = (np.cumsum(count) - count)[texts]
        steps = [place[at[: int((count > k).sum())] + k] for k in range(int(count.max(initial=0)))]
        rows = len(size) - np.cumsum(np.bincount(size, minlength=CHUNK + 1))[:CHUNK]
        return cls(np.concatenate(parts), first, (first[text] + nth * CHUNK)[order], size[order], rows[rows > 0], steps)


def _scaled(x: np.ndarray) -> np.ndarray:
    return x / x.sum(axis=-1, keepdims=True)


def _across_chunks(model: Markov, t: Texts) -> np.ndarray:
    """For each chunk the matrix that takes state probabilities before it to those after it, up to a factor."""
    states = len(model.start)
    across = np.broadcast_to(np.eye(states), (len(t.begin), states, states)).copy()
    for k, n in enumerate(t.rows):
        x = across[:n] * model.emit[t.symbols[t.begin[:n] + k]][:, None, :]
        across[:n] = (x / x.sum(axis=(1, 2), keepdims=True)) @ model.move
    return across


def forward(model: Markov, t: Texts, across: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """Scaled forward recursion: state probabilities given the text so far, and each symbol's probability.

    The product of a text's symbol probabilities is its exact likelihood.
    """
    before = np.tile(model.start, (len(t.begin), 1))
    for now, then in zip(t.steps, t.steps[1:], strict=False):
        now = now[: len(then)]
        before[then] = _scaled(np.einsum("ni,nij->nj", before[now], across[now]))
    reached = np.empty((len(t.symbols), len(model.start)))
    likely = np.empty(len(t.symbols))
    for k, n in enumerate(t.rows):
        at = t.begin[:n] + k
        x = before[:n] * model.emit[t.symbols[at]]
        likely[at] = x.sum(axis=1)
        reached[at] = x = x / likely[at][:, None]
        before[:n] = x @ model.move
    return reached, likely


def expected_counts(model: Markov, t: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Baum-Welch expectations of starts, moves and emitted symbols over some texts."""
    across = _across_chunks(model, t) if len(t.steps) > 1 else None
    reached, _ = forward(model, t, across)
    after = np.ones((len(t.begin), len(model.start)))
    for now, then in reversed(list(zip(t.steps, t.steps[1:], strict=False))):
        after[now[: len(then)]] = _scaled(np.einsum("nij,nj->ni", across[then], after[then]))
    moves = np.zeros_like(model.move)
    for k in range(len(t.rows) - 1, -1, -1):
        n = t.rows[k]
        at = t.begin[:n] + k
        later = after[:n] @ model.move.T
        total = (reached[at] * later).sum(axis=1, keepdims=True)
        moves += (reached[at] / total).T @ after[:n]
        after[:n] = _scaled(model.emit[t.symbols[at]] * later)
        reached[at] *= later / total
    # The last symbol of a text moves nowhere.
    last = np.append(t.first[1:], len(t.symbols)) - 1
    moves -= reached[last].sum(axis=0)[:, None]
    emitted = np.stack([np.bincount(t.symbols, w, len(model.emit)) for w in reached.T], axis=1)
    return reached[t.first].sum(axis=0), np.maximum(moves * model.move, 0), emitted


def hidden_markov_scores(
    docs: DataFrame,
    learn: Column,
    id_col: str = "doc_id",
    text_col: str = "text",
    states: int = 4,
    iterations: int = 4,
    own_words: int = 65_536,
    endings: int = 1_024,
) -> DataFrame:
    """Score every text by a hidden Markov model trained on the rows for which ``learn`` is true.

    Texts are lower-cased (A-Z), split at ASCII white space and closed by an
    end token.  The most frequent words, at most ``own_words`` and never some of
    about the same frequency without the others, are symbols of their own; the others are emitted through one of ``endings`` groups by their last
    characters, in which a word has the probability (c + 1) / (C + V + 1), for
    its count, the group's and its distinct words.  So the model gives every
    known word, and one unknown word per group, a share of exactly 1.

    Words are counted over all learning texts.  In each iteration every task
    computes the Baum-Welch expectations of its texts; these are summed by
    symbol across tasks, and only the sums, whose size the parameters fix,
    reach the driver.  Counts of rare words stay distributed and are joined to
    the texts that use them.

    Returns one row per input row: (id, n_tokens, n_known, train_tokens,
    base_score, score).  ``base_score`` is the log10 probability by word
    frequencies alone, with add-one smoothing.  NULL, empty and blank texts
    are one end token.  If nothing is learnt from, all words are unknown.
    """
    spark = docs.sparkSession
    work = new_work_dir(spark, "hidden-markov")
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(learn, F.lit(False)).alias("learn"), utf8(text_col).alias("text"))

    def counted(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter[bytes] = Counter()

        def table() -> pd.DataFrame:
            out = pd.DataFrame({"word": list(counts), "n": list(counts.values())})
            out["ending"] = [ending(w, endings) for w in counts]
            counts.clear()
            return out

        for frame in frames:
            for text in frame["text"]:
                counts.update(lower_words(text))
                counts[END] += 1
                if len(counts) > 500_000:
                    yield table()
        yield table()

    words = texts.where("learn").select("text").mapInPandas(counted, "word binary, n bigint, ending int")
    words.groupBy("word").agg(F.sum("n").alias("n"), F.first("ending").alias("ending")).write.parquet(f"{work}/words")
    words = spark.read.parquet(f"{work}/words")
    tokens, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    # Steps of a sixteenth octave: so few that their sizes fit the driver for any corpus.
    step = F.floor(16 * F.log2("n"))
    sizes = sorted(words.groupBy(step.alias("step")).count().collect(), reverse=True)
    fitting = int(np.searchsorted(np.cumsum([r["count"] for r in sizes]), own_words, "right"))
    frequent = step > sizes[fitting].step if fitting < len(sizes) else F.lit(True)
    top = sorted(words.where(frequent).select("word", "n").collect(), key=lambda r: (-r.n, r.word))
    own = {bytes(r.word): k for k, r in enumerate(top)}
    rest = words.where(~frequent)
    groups = np.zeros((endings, 2))
    for r in rest.groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("v")).collect():
        groups[r.ending] = r.n, r.v
    counts = np.concatenate([[r.n for r in top], groups[:, 0]])
    group_log = np.log10(groups.sum(axis=1) + 1)
    own_log = np.log10(np.array([r.n for r in top], float) + 1)

    def encoded(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first = len(own)
        for frame in in_slices(frames, "text", 4_000_000):
            symbols, rare = [], []
            for text in frame["text"]:
                line = [*lower_words(text), END]
                numbers = np.fromiter(map(own.get, line, repeat(-1)), np.int32, len(line))
                at = np.flatnonzero(numbers < 0)
                rare.append([line[k] for k in at])
                numbers[at] = [first + ending(w, endings) for w in rare[-1]]
                symbols.append(numbers.tobytes())
            out = frame[["row", "id", "learn"]].copy()
            out["symbols"], out["rare"] = symbols, rare
            yield out

    kind = docs.schema[id_col].dataType.simpleString()
    numbered = texts.withColumn("row", F.monotonically_increasing_id())
    numbered.mapInPandas(
        encoded, f"row bigint, id {kind}, learn boolean, symbols binary, rare array<binary>"
    ).write.parquet(f"{work}/symbols")
    lines = spark.read.parquet(f"{work}/symbols")

    model = _fit(lines.where("learn").select("symbols"), counts, states, iterations)

    def scored(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in in_slices(frames, "symbols", SLICE_BYTES):
            t = Texts.of([np.frombuffer(s, np.int32) for s in frame["symbols"]])
            _, likely = forward(model, t, _across_chunks(model, t) if len(t.steps) > 1 else None)
            known = t.symbols < len(own)
            group = np.where(known, 0, group_log[np.maximum(t.symbols - len(own), 0)])
            common = np.where(known, np.append(own_log, 0)[np.minimum(t.symbols, len(own))], 0)
            out = frame[["row", "id"]].copy()
            out["n_tokens"] = np.diff(np.append(t.first, len(t.symbols)))
            out["own_known"] = np.add.reduceat(known, t.first, dtype=np.int64)
            out["own_log"] = np.add.reduceat(common, t.first)
            out["model_log"] = np.add.reduceat(np.log10(likely) - group, t.first)
            yield out

    scores = lines.select("row", "id", "symbols").mapInPandas(
        scored, f"row bigint, id {kind}, n_tokens bigint, own_known bigint, own_log double, model_log double"
    )
    rare = (
        lines.select("row", F.explode("rare").alias("word"))
        .join(rest.select("word", "n"), "word")
        .groupBy("row")
        .agg(F.count("*").alias("rare_known"), F.sum(F.log10(F.col("n") + 1)).alias("rare_log"))
    )
    rare_log = F.coalesce("rare_log", F.lit(0.0))
    return scores.join(rare, "row", "left").select(
        F.col("id").alias(id_col),
        "n_tokens",
        (F.col("own_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("bigint").alias("train_tokens"),
        (F.col("own_log") + rare_log - F.col("n_tokens") * float(np.log10(tokens + distinct + 1))).alias("base_score"),
        (F.col("model_log") + rare_log).alias("score"),
    )


def _fit(lines: DataFrame, counts: np.ndarray, states: int, iterations: int) -> Markov:
    """Baum-Welch over all lines, from states seeded by words that keep apart."""
    usual = _scaled(counts + 1)
    model = _seeded(lines, usual, states)
    fields = [f"s{k}" for k in range(states)]
    for _ in range(iterations):

        def expected(frames: Iterable[pd.DataFrame], model: Markov = model) -> Iterator[pd.DataFrame]:
            total = np.zeros((len(model.emit) + states + 1, states))
            for frame in in_slices(frames, "symbols", SLICE_BYTES):
                start, moves, emitted = expected_counts(model, Texts.of([np.frombuffer(s, np.int32) for s in frame["symbols"]]))
                total += np.concatenate([emitted, moves, start[None]])
            used = np.flatnonzero(total.any(axis=1))
            yield pd.DataFrame(total[used], columns=fields).assign(symbol=used)

        sums = lines.mapInPandas(expected, ", ".join(f"{f} double" for f in fields) + ", symbol int")
        found = sums.groupBy("symbol").agg(*[F.sum(f).alias(f) for f in fields]).toPandas()
        total = np.zeros((len(counts) + states + 1, states))
        total[found["symbol"]] = found[fields]
        emitted, moves, start = np.split(total, [len(counts), len(counts) + states])
        # A hundred tokens of usual text keep every state able to emit every symbol.
        emit = emitted + 100 * usual[:, None]
        model = replace(model, start=_scaled(start[0] + 1), move=_scaled(moves + 1), emit=emit / emit.sum(axis=0))
    return model


def _seeded(lines: DataFrame, usual: np.ndarray, states: int) -> Markov:
    """One state around each of several frequent words that rarely share a text."""
    seeds = min(SEED_WORDS, len(usual))

    def together(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((seeds, seeds))
        for frame in in_slices(frames, "symbols", SLICE_BYTES):
            holds = np.zeros((len(frame), seeds), np.float32)
            for k, s in enumerate(frame["symbols"]):
                symbols = np.frombuffer(s, np.int32)
                holds[k, symbols[symbols < seeds]] = 1
            total += holds.T @ holds
        yield pd.DataFrame({"a": np.arange(seeds), "texts": list(total)})

    pairs = lines.mapInPandas(together, "a int, texts array<double>").select("a", F.posexplode("texts").alias("b", "n"))
    shared = np.zeros((seeds, seeds))
    for r in pairs.groupBy("a", "b").agg(F.sum("n").alias("n")).where("n > 0").collect():
        shared[r.a, r.b] = r.n
    holders = np.maximum(np.diag(shared), 1)
    # The end token is in every text, so it tells nothing; nor do words of few texts.
    apart = np.where((np.diag(shared) < 0.02 * holders.max()) | (np.diag(shared) >= holders.max()), 2.0, 0.0)
    chosen = [int(np.argmax(np.where(apart < 2, holders, 0)))]
    while len(chosen) < states:
        closest = apart + (shared[:, chosen] / holders[:, None]).max(axis=1)
        closest[chosen] = 3
        chosen.append(int(np.argmin(closest)))
    lift = np.ones((len(usual), states))
    lift[:seeds] = (shared[:, chosen] + 0.1) / holders[chosen] / (holders[:, None] / holders.max())
    emit = usual[:, None] * lift
    move = np.full((states, states), 0.1 / max(1, states - 1))
    np.fill_diagonal(move, 0.9)
    return Markov(np.full(states, 1 / states), _scaled(move), emit / emit.sum(axis=0))
