"""Periodic runs: stretches in which a text repeats itself, caught while its words arrive."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilnflow.llm.words import in_slices, mixed, utf8

RUNS = "n_words bigint, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed binary"
#: Odd, so that its powers never vanish in 64 bits.
BASE = np.uint64(0x9E3779B97F4A7C15)
#: Periods that a run must have so that a block's end surely lies at the centre of one of its squares.
FEWEST_PERIODS = 4


class SquareCatchers:
    """The periodic runs of a sequence of word numbers that grows at its end.

    A square is a stretch of words followed by the same words again.  As soon
    as a block of 2**k words is complete, a catcher stands at its end.  It
    waits for squares centred there whose half has more than 2**(k-1) and at
    most 2**k words.  Each appended word lets the catchers compare a longer
    suffix of the sequence with the words before it; a suffix that equals
    them is a new square.  A square grows in both directions to a run.

    A run of four periods or more holds more than 2**k possible centres, so
    the end of some block is one of them and no such run escapes.  How the
    words are split into appends makes no difference.
    """

    def __init__(self, longest_period: int | None = None):
        self.words = np.zeros(0, np.int64)
        self.longest_period = longest_period
        #: (start, period) of every run found, with its end.
        self.ends: dict[tuple[int, int], int] = {}
        self._latest = (0, 0, 0)
        self._powers = np.ones(1, np.uint64)
        self._sums = np.zeros(1, np.uint64)

    def append(self, words: np.ndarray) -> None:
        """Add words and find the squares that they complete."""
        before = len(self.words)
        self.words = np.concatenate([self.words, np.asarray(words, np.int64)])
        more = np.full(len(words), BASE)
        powers = np.multiply.accumulate(np.concatenate([self._powers[-1:], more]))
        sums = np.cumsum(mixed(self.words[before:].astype(np.uint64)) * powers[:-1]) + self._sums[-1]
        self._powers = np.concatenate([self._powers, powers[1:]])
        self._sums = np.concatenate([self._sums, sums])
        for (start, period), end in self.ends.items():
            if end == before:
                self.ends[start, period] = self._last_match(before - period, period) + period
        size = 1
        while 2 * (size // 2 + 1) <= len(self.words) and size // 2 < (self.longest_period or len(self.words)):
            centres, periods = self._caught(size, before)
            fresh = ~self._covered(centres, periods, size // 2)
            for centre, period in zip(centres[fresh].tolist(), periods[fresh].tolist(), strict=True):
                self._merge(centre, period)
            size *= 2

    def _caught(self, size: int, before: int) -> tuple[np.ndarray, np.ndarray]:
        """Centre and period of the squares that end past ``before`` and are centred at the end of a block."""
        words, n = self.words, len(self.words)
        first = max(1, before // size)
        last = (n - 1) // size
        if last < first:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        # The first word after a block must equal the first of the half square before its end.
        blocks = words[(first - 1) * size : last * size].reshape(-1, size)[:, : size - size // 2]
        block, offset = np.nonzero(blocks == words[first * size : last * size + 1 : size, None])
        centre, period = (first + block) * size, size - offset
        end = centre + period
        near = (end <= n) & (end > before)
        centre, period, end = centre[near], period[near], end[near]
        same = words[centre - 1] == words[end - 1]
        centre, period, end = centre[same], period[same], end[same]
        sums = self._sums
        same = (sums[centre] - sums[centre - period]) * self._powers[period] == sums[end] - sums[centre]
        order = np.lexsort((centre[same], period[same]))
        return centre[same][order], period[same][order]

    def _covered(self, centres: np.ndarray, periods: np.ndarray, below: int) -> np.ndarray:
        """Which squares lie inside a run of at most ``below`` as period: theirs is a multiple of it."""
        runs = sorted((start, end) for (start, period), end in self.ends.items() if period <= below)
        if not runs or not len(centres):
            return np.zeros(len(centres), bool)
        starts, ends = np.array(runs).T
        at = np.searchsorted(starts, centres - periods, "right") - 1
        return (at >= 0) & (np.maximum.accumulate(ends)[at] >= centres + periods)

    def _merge(self, centre: int, period: int) -> None:
        """Add the run around a square, unless the square belongs to the last run of this period."""
        known, begin, stop = self._latest
        if known == period and begin <= centre - period and centre + period <= stop:
            return
        start = self._first_match(centre - 1, period)
        end = self._last_match(centre - 1, period) + period
        # Words are compared here, so two texts that merely share a hash are no square.
        if end - start >= 2 * period:
            self.ends[start, period] = end
            self._latest = (period, start, end)

    def _last_match(self, at: int, period: int) -> int:
        """The end of the stretch from ``at`` on in which each word recurs one period later."""
        words, step = self.words, 32
        while True:
            stop = min(at + step, len(words) - period)
            differ = np.flatnonzero(words[at:stop] != words[at + period : stop + period])
            if len(differ):
                return at + int(differ[0])
            if stop == len(words) - period:
                return stop
            at, step = stop, 2 * step

    def _first_match(self, at: int, period: int) -> int:
        """The start of the stretch up to and with ``at`` in which each word recurs one period later."""
        words, stop, step = self.words, at + 1, 32
        while True:
            begin = max(0, stop - step)
            differ = np.flatnonzero(words[begin:stop] != words[begin + period : stop + period])
            if len(differ):
                return begin + int(differ[-1]) + 1
            if begin == 0:
                return 0
            stop, step = begin, 2 * step


def _slice_runs(texts: list[bytes], least_words: int, least_periods: int) -> pd.DataFrame:
    """One row of ``RUNS`` for each text; a mark between the texts that equals no word keeps runs inside them."""
    split = [t.split() for t in texts]
    lengths = np.array([len(w) for w in split], np.int64)
    flat = np.empty(int(lengths.sum()), object)
    flat[:] = [w for own in split for w in own]
    begins = np.cumsum(lengths + 1) - lengths - 1
    marks = np.zeros(len(flat) + len(texts), bool)
    marks[begins + lengths] = True
    words = np.empty(len(marks), np.int64)
    words[marks] = -1 - np.arange(len(texts))
    words[~marks] = pd.factorize(flat)[0]
    catchers = SquareCatchers(int(lengths.max(initial=0)) // least_periods)
    catchers.append(words)
    runs: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for (start, period), end in sorted(catchers.ends.items()):
        if end - start >= max(least_words, least_periods * period):
            text = int(np.searchsorted(begins, start, "right")) - 1
            runs[text].append((start - int(begins[text]), end - start, period))
    for own, found in zip(split, runs, strict=True):
        if found:
            extra = np.zeros(len(own) + 1, np.int64)
            for start, length, period in found:
                extra[start + period] += 1
                extra[start + length] -= 1
            own[:] = [own[k] for k in np.flatnonzero(np.cumsum(extra[:-1]) == 0)]
    return pd.DataFrame({"n_words": lengths, "runs": runs, "collapsed": [b" ".join(w) for w in split]})


def periodic_runs(
    docs: DataFrame,
    text_col: str = "text",
    least_words: int = 6,
    least_periods: int = 4,
    out_col: str = "periodic",
) -> DataFrame:
    """Add a struct of ``RUNS`` about each whole text; the documents are not shuffled.

    A run is a stretch of words, numbered from 0, with a smallest period: words
    one period apart are equal, and no neighbouring word continues that.  It
    has ``least_words`` words and ``least_periods`` periods (4 at least) or
    more.  ``collapsed`` is the text, its words joined by single spaces, with
    only the first period of every run left.

    NULL, empty and blank texts have no words, no runs and an empty
    ``collapsed``.  Texts of any length are searched whole.  A column named
    ``out_col`` is replaced.
    """
    if least_periods < FEWEST_PERIODS:
        raise ValueError(f"least_periods must be {FEWEST_PERIODS} or more")

    @F.pandas_udf(RUNS)
    def found(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            slices = in_slices([batch.to_frame("text")], "text", 1_000_000)
            parts = [_slice_runs(list(s["text"]), least_words, least_periods) for s in slices]
            yield pd.concat(parts, ignore_index=True) if parts else _slice_runs([], least_words, least_periods)

    return docs.withColumn(out_col, found.asNondeterministic()(utf8(text_col)))


def run_summary(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: how many runs it has, its longest run, and digests of all runs and of the collapsed text.

    The longest run is the one with the smallest start, then period, among
    those of greatest length; without runs its columns are NULL.
    """
    found = periodic_runs(docs, text_col).select(F.col(id_col), F.col("periodic.*"))
    longest = F.array_min(F.transform("runs", lambda r: F.struct(-r["length"], r["start"], r["period"])))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    length = -longest["col1"]
    return found.select(
        id_col,
        F.size("runs").cast("bigint").alias("n_runs"),
        longest["start"].alias("start"),
        length.alias("length"),
        longest["period"].alias("period"),
        F.floor(1000 * length / longest["period"]).cast("bigint").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
