"""Repetition inside documents, measured on the suffix array of their words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilnflow.llm.words import in_slices, utf8

MEASURES = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
    "n_repeat_words bigint, covered_words bigint, longest_repeat bigint"
)
NOT_SYMBOLS = bytes(b for b in range(256) if b not in b"#*$%&|<>")
CONTINUATION = bytes(range(0x80, 0xC0))


def suffix_levels(words: np.ndarray, text: np.ndarray) -> list[np.ndarray]:
    """Ranks of all suffixes by their first 1, 2, 4, ... words, until no two are equal.

    ``words`` are the word numbers of several texts laid end to end and
    ``text`` the text that each belongs to.  A suffix ends with its text.
    Ranks are positions in the sorted order, so the last level is the inverse
    suffix array.  Each level sorts only the suffixes that are still tied.
    """
    n = len(words)
    order = np.lexsort((words, text))
    fresh = np.ones(n, bool)
    fresh[1:] = (words[order][1:] != words[order][:-1]) | (text[order][1:] != text[order][:-1])
    rank = np.empty(n, np.int64)
    rank[order] = np.maximum.accumulate(np.where(fresh, np.arange(n), 0))
    levels, step = [rank], 1
    tied = order[~(fresh & np.append(fresh[1:], True))]
    while len(tied):
        ahead = np.minimum(tied + step, n - 1)
        inside = (tied + step < n) & (text[ahead] == text[tied])
        second = np.where(inside, rank[ahead], -1)
        order = np.argsort(rank[tied] * (n + 1) + second + 1, kind="stable")
        tied, second = tied[order], second[order]
        first, at = rank[tied], np.arange(len(tied))
        group = np.append(True, first[1:] != first[:-1])
        fresh = group | np.append(True, second[1:] != second[:-1])
        rank = rank.copy()
        rank[tied] = first + np.maximum.accumulate(np.where(fresh, at, 0)) - np.maximum.accumulate(np.where(group, at, 0))
        levels.append(rank)
        tied = tied[~(fresh & np.append(fresh[1:], True))]
        step *= 2
    return levels


def longest_repeats(levels: list[np.ndarray], text: np.ndarray, least: int) -> np.ndarray:
    """For each position: the words from there on that occur elsewhere in its text, or 0 if under ``least``.

    Neighbours in the suffix array share the longest common prefixes.  A
    prefix is measured by comparing ranks from the highest level down.
    """
    n = len(text)
    array = np.empty(n, np.int64)
    array[levels[-1]] = np.arange(n)
    a, b = array[:-1], array[1:]
    floor = levels[min(len(levels) - 1, least.bit_length() - 1)]
    close = floor[a] == floor[b]
    a, b = a[close], b[close]
    common = np.zeros(len(a), np.int64)
    for k in range(len(levels) - 1, -1, -1):
        x, y = np.minimum(a + common, n - 1), np.minimum(b + common, n - 1)
        inside = (np.maximum(a, b) + common < n) & (text[x] == text[a]) & (text[y] == text[b])
        common += np.where(inside & (levels[k][x] == levels[k][y]), 1 << k, 0)
    common[common < least] = 0
    longest = np.zeros(n, np.int64)
    longest[b] = common
    longest[a] = np.maximum(longest[a], common)
    return longest


def under(begins: np.ndarray, lengths: np.ndarray, n: int) -> np.ndarray:
    """Which of ``n`` positions lie in the union of the given spans."""
    edges = np.bincount(begins, minlength=n + 1) - np.bincount(begins + lengths, minlength=n + 1)
    return np.cumsum(edges)[:n] > 0


def _repeated_windows(levels: list[np.ndarray], text: np.ndarray) -> np.ndarray:
    """Positions where a three-word window starts that its text holds twice or more."""
    if len(levels) < 2:
        return np.zeros(0, np.int64)
    pairs, n = levels[1], len(text)
    at = np.flatnonzero(np.bincount(pairs, minlength=n)[pairs] > 1)
    at = at[at + 2 < n]
    at = at[text[at + 2] == text[at]]
    _, which, count = np.unique(pairs[at] * n + levels[0][at + 2], return_inverse=True, return_counts=True)
    return at[count[which] > 1]


def _duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.split()]
    return len(lines) - len(set(lines))


def measure(texts: list[bytes], least: int) -> pd.DataFrame:
    """One row of ``MEASURES`` for each text."""
    split = [t.split() for t in texts]
    n_words = np.array([len(w) for w in split], np.int64)
    out = {
        "n_words": n_words,
        "word_chars": [len(b"".join(w).translate(None, CONTINUATION)) for w in split],
        "n_symbols": [len(t.translate(None, NOT_SYMBOLS)) for t in texts],
        "n_dup_lines": [_duplicate_lines(t) for t in texts],
        "n_repeat_words": 0,
        "covered_words": 0,
        "longest_repeat": 0,
    }
    total = int(n_words.sum())
    if total:
        flat = np.empty(total, object)
        flat[:] = [w for own in split for w in own]
        text = np.repeat(np.arange(len(texts)), n_words)
        levels = suffix_levels(pd.factorize(flat)[0], text)
        windows = _repeated_windows(levels, text)
        repeats = longest_repeats(levels, text, least)
        begins = np.flatnonzero(repeats)
        for name, spans in (
            ("n_repeat_words", (windows, np.full(len(windows), 3))),
            ("covered_words", (begins, repeats[begins])),
        ):
            out[name] = np.bincount(text[under(*spans, total)], minlength=len(texts))
        longest = np.zeros(len(texts), np.int64)
        np.maximum.at(longest, text[begins], repeats[begins])
        out["longest_repeat"] = longest
    return pd.DataFrame(out)


def repetition_measures(
    docs: DataFrame, text_col: str = "text", least_words: int = 8, out_col: str = "repetition"
) -> DataFrame:
    """Add a struct of ``MEASURES`` about each whole text; the documents are not shuffled.

    ``covered_words`` counts the words under the union of all maximal repeated
    word sequences of at least ``least_words`` words, ``longest_repeat`` the
    words of the longest.  ``n_repeat_words`` counts words in three-word
    windows that occur twice or more, ``n_dup_lines`` lines with a word that
    equal an earlier line.  NULL, empty and blank texts have zeros.  A column
    named ``out_col`` is replaced.
    """

    @F.pandas_udf(MEASURES)
    def measured(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            slices = in_slices([batch.to_frame("text")], "text", 2_000_000)
            parts = [measure(list(s["text"]), least_words) for s in slices]
            yield pd.concat(parts, ignore_index=True) if parts else measure([], least_words)

    return docs.withColumn(out_col, measured.asNondeterministic()(utf8(text_col)))


def repeats_too_much(out_col: str = "repetition", max_covered: float = 0.3, max_longest: int = 100):
    """Whether repeats cover more than a fraction of the words, or one repeat has more words than allowed."""
    r = F.col(out_col)
    return (r["covered_words"] > max_covered * r["n_words"]) | (r["longest_repeat"] > max_longest)
