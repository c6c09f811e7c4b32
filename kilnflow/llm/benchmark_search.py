"""Benchmark passages inside documents, found with a Wu-Manber multi-pattern search over words."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kilnflow.llm.words import alphanumeric_words, utf8

FOUND = "n_words bigint, spans array<struct<begin:int,end:int>>, items array<string>"
#: Benchmark text that one scan of the documents looks for; its tables stay below about 1 GB a task.
SCAN_BYTES = 32_000_000


class PatternTables:
    """Shift and suffix tables over patterns of one length, counted in words.

    A block is the last two words under the window (one, for one-word
    patterns).  ``shift`` holds, for every block inside a pattern, how far
    the window can move before the block could end a pattern; a block that no
    pattern has lets it move by nearly a whole pattern.  Patterns that end in
    a block are kept in its bucket by their first words, and compared in full.
    """

    def __init__(self, patterns: Iterable[tuple[bytes, ...]], length: int):
        self.length, self.width = length, min(2, length)
        self.shift: dict[tuple[bytes, ...], int] = {}
        self.buckets: dict[tuple[bytes, ...], list[tuple[bytes, ...]]] = {}
        for pattern in patterns:
            for end in range(self.width, length + 1):
                block = pattern[end - self.width : end]
                self.shift[block] = min(length - end, self.shift.get(block, length))
            self.buckets.setdefault(pattern[-self.width :] + pattern[: self.width], []).append(pattern)

    def occurrences(self, words: Sequence[bytes]) -> Iterator[tuple[int, tuple[bytes, ...]]]:
        """(first word, pattern) of every occurrence in a text."""
        length, width, shift = self.length, self.width, self.shift
        furthest, end, last = length - width + 1, length, len(words)
        while end <= last:
            block = tuple(words[end - width : end])
            step = shift.get(block, furthest)
            if step:
                end += step
                continue
            begin = end - length
            window = tuple(words[begin:end])
            if window in self.buckets.get(block + window[:width], ()):
                yield begin, window
            end += 1


def _merged(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for begin, end in sorted(spans):
        if out and begin <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((begin, end))
    return out


def _search(owners: dict[tuple[bytes, ...], set[str]], text: Column) -> Column:
    """A column with what the given windows find in ``text``."""

    @F.pandas_udf(FOUND)
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        lengths = sorted({len(w) for w in owners})
        tables = [PatternTables((w for w in owners if len(w) == n), n) for n in lengths]
        for batch in batches:
            rows = []
            for content in batch:
                words = alphanumeric_words(content)
                hits = [(begin, window) for t in tables for begin, window in t.occurrences(words)]
                items = set().union(*(owners[w] for w in {w for _, w in hits}))
                spans = _merged((begin, begin + len(w)) for begin, w in hits)
                rows.append((len(words), [{"begin": b, "end": e} for b, e in spans], sorted(items)))
            yield pd.DataFrame(rows, columns=["n_words", "spans", "items"])

    return search.asNondeterministic()(text)


def benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    window_words: int = 10,
    found_col: str = "found",
) -> DataFrame:
    """Add a struct (n_words, spans, items) saying where benchmark items occur in each document.

    Every run of ``window_words`` consecutive words of an item is searched
    for; an item with fewer words is searched for as a whole.  ``spans`` are
    the merged word ranges (end exclusive) under any occurrence, ``items`` the
    sorted ids of the items that they come from.

    The documents are scanned where they lie, without a shuffle.  The
    benchmark's windows travel with the scan; their size is measured first,
    and a benchmark over ``SCAN_BYTES`` is searched in several scans, whose
    finds are merged row by row.

    NULL, empty and wordless texts (on either side) find nothing.  An item
    without id still marks words but is not listed.  Repeated documents each
    get their row; repeated items count once.  A column named ``found_col`` is
    replaced.
    """
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), utf8(item_text_col).alias("text"))
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    scans = -(-total // SCAN_BYTES) or 1
    out = docs
    for scan in range(scans):
        owners: dict[tuple[bytes, ...], set[str]] = {}
        for item, text in items.where(F.pmod(F.xxhash64("text"), F.lit(scans)) == scan).toLocalIterator():
            words = alphanumeric_words(bytes(text))
            for k in range(max(1, len(words) - window_words + 1) if words else 0):
                owners.setdefault(tuple(words[k : k + window_words]), set()).update([item] if item is not None else [])
        now = _search(owners, utf8(text_col))
        out = out.withColumn(found_col, now if scan == 0 else _both(F.col(found_col), now))
    return out


def _both(one: Column, other: Column) -> Column:
    """The finds of two scans of the same text."""

    @F.pandas_udf(FOUND)
    def joined(x: pd.DataFrame, y: pd.DataFrame) -> pd.DataFrame:
        spans = [
            [{"begin": b, "end": e} for b, e in _merged((s["begin"], s["end"]) for s in (*p, *q))]
            for p, q in zip(x["spans"], y["spans"], strict=True)
        ]
        items = [sorted({*p, *q}) for p, q in zip(x["items"], y["items"], strict=True)]
        return pd.DataFrame({"n_words": x["n_words"], "spans": spans, "items": items})

    return joined(one, other)


def without_benchmark_passages(docs: DataFrame, benchmark: DataFrame, **how) -> DataFrame:
    """The documents in which no benchmark window occurs, with their own columns.

    ``how`` is passed to :func:`benchmark_passages`.
    """
    found = "__benchmark_passages"
    marked = benchmark_passages(docs, benchmark, found_col=found, **how)
    return marked.where(F.size(f"{found}.spans") == 0).select(*docs.columns)
