"""Periodic runs against a search that tries every period at every place."""

import hashlib
import random

import numpy as np
import pytest

from kilnflow.llm.periodic_runs import SquareCatchers, periodic_runs, run_summary

DOCS = "doc_id bigint, text string, periodic string, start int, runs int"


def all_runs(words, least_words=6, least_periods=4):
    found = set()
    for period in range(1, len(words) // least_periods + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            inside = any(s <= start and start + length <= s + size for s, size, p in found if period % p == 0)
            if length >= max(least_words, least_periods * period) and not inside:
                found.add((start, length, period))
            start = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def periodic_words(seed):
    """Random words over a small alphabet, with stretches that repeat themselves."""
    rng = random.Random(seed)
    words = []
    while len(words) < rng.choice((0, 5, 40, 300)):
        part = [rng.choice("abcd") for _ in range(rng.randint(1, 12))]
        words += (part * rng.randint(1, 9))[: rng.randint(1, 80)]
    return words


def as_text(words):
    return None if words is None else " ".join(words)


def test_runs_match_brute_force(spark):
    texts = [periodic_words(seed) for seed in range(150)]
    texts += [[], ["a"], ["a"] * 5, ["a"] * 6, ["a"] * 3000, ["x", "y", "z"] * 500 + ["x"], ["long"] + ["w"] * 7]
    rows = [(k, as_text(t), "own", 1, 2) for k, t in enumerate(texts)]
    rows += [(None, None, None, None, None), (3, " \n\t ", None, None, None), (3, "A a A a A a A a", None, None, None)]
    texts += [[], [], "A a A a A a A a".split()]
    got = periodic_runs(spark.createDataFrame(rows, DOCS)).select("doc_id", "text", "periodic").collect()
    assert len(got) == len(texts)
    for row, words in zip(got, texts, strict=True):
        runs = all_runs(words)
        assert row.periodic.n_words == len(words)
        assert sorted(map(tuple, row.periodic.runs), key=lambda r: (r[0], r[2])) == runs
        kept = [w for k, w in enumerate(words) if not any(s + p <= k < s + size for s, size, p in runs)]
        assert row.periodic.collapsed == as_text(kept).encode()


def test_words_may_arrive_in_any_portions():
    for seed in range(40):
        words = np.array([ord(w) for w in periodic_words(seed)], np.int64)
        rng = random.Random(seed)
        at_once, in_parts = SquareCatchers(), SquareCatchers()
        at_once.append(words)
        while len(words):
            size = rng.randint(1, 9)
            in_parts.append(words[:size])
            words = words[size:]
        long_runs = [{k: e for k, e in c.ends.items() if e - k[0] >= 4 * k[1]} for c in (at_once, in_parts)]
        assert long_runs[0] == long_runs[1]


def test_summary_of_the_longest_run(spark):
    rows = [(1, "x " + "a b " * 5 + "c c c c c c c c c c", None, 0, 0), (2, "no run here", None, 0, 0), (3, None, None, 0, 0)]
    got = {r.doc_id: r for r in run_summary(spark.createDataFrame(rows, DOCS)).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert got[1][1:] == (2, 1, 10, 2, 5000, digest("1,10,2\n11,10,1\n"), digest("x a b c"))
    assert got[2][1:] == (0, None, None, None, None, digest(""), digest("no run here"))
    assert got[3][1:] == (0, None, None, None, None, digest(""), digest(""))


def test_no_rows_and_too_few_periods(spark):
    docs = spark.createDataFrame([], DOCS)
    assert run_summary(docs).count() == 0
    with pytest.raises(ValueError):
        periodic_runs(docs, least_periods=3)
