"""Collocations against plain counting."""

import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from kilnflow.llm import collocations as module
from kilnflow.llm.collocations import collocations

DOCS = "doc_id bigint, text string, lang string, rank int, phrase string, grp int, n int"


def plain(rows, least, top, longest=5):
    counts, totals = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", lower):
            words = [w for w in re.split("[ \t]+", piece) if w]
            totals[lang or "und"] += len(words)
            for size in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[k : k + size]) for k in range(len(words) - size + 1))
    found = []
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        held = {
            p[i : i + m]: 0 for p, a in frequent.items() for m in range(2, len(p)) for i in range(len(p) - m + 1) if a >= f[p[i : i + m]]
        }
        scored = []
        for p, a in frequent.items():
            cuts = [(1000 * a * totals[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            if p not in held:
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            found.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(found)


def documents():
    rng = random.Random(4)
    phrases = ["new york city", "a b a b a", "Über die Brücke", "once upon a time there", "x\x01y z", "of the"]
    rows = []
    for k in range(400):
        words = [rng.choice(phrases) if rng.random() < 0.3 else f"w{int(rng.paretovariate(0.7)) % 50}" for _ in range(rng.randint(0, 60))]
        text = "".join(w + rng.choice([" ", " ", "  ", "\t", ", ", ".", "\n", " é "]) for w in words)
        rows.append((k, text, rng.choice(["en", "en", "de", None]), 1, "own", 2, 3))
    return [*rows, (900, None, "en", None, None, None, None), (901, "", "empty", None, None, None, None), (902, " ,", None, None, None, None, None)]


def test_cut_and_united_automata_lose_nothing():
    automata = [module.shard_automaton(pa.array([(r[1] or "").encode()]), 5) for r in documents()]
    bounds = sorted(a.key(len(a.paths) // 2) for a in automata if len(a.paths))[::40]
    whole = module.Automaton.union(automata)
    cuts = [0, *(whole.place(b) for b in bounds), len(whole.paths)]
    assert cuts == sorted(cuts)
    for begin, end in zip(cuts[:-1], cuts[1:], strict=True):
        part = module.Automaton.unpacked(whole.part(begin, end).packed())
        assert [part.key(k) for k in range(len(part.paths))] == [whole.key(k) for k in range(begin, end)]
        assert part.weights.tolist() == whole.weights[begin:end].tolist()


@pytest.mark.parametrize("sizes", [{}, {"shard_bytes": 3_000, "range_paths": 700}])
def test_matches_plain_counting(spark, sizes):
    rows = documents()
    got = collocations(spark.createDataFrame(rows, DOCS).repartition(3), least=20, top=60, **sizes)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    expect = plain(rows, 20, 60)
    assert len(expect) > 20
    assert sorted(map(tuple, got.collect())) == expect


def test_no_rows(spark):
    assert collocations(spark.createDataFrame([], DOCS)).count() == 0


def test_a_row_group_holds_few_automata(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(module, "new_work_dir", lambda spark, name: str(tmp_path))
    monkeypatch.setitem(module.SMALL_ROW_GROUPS, "parquet.block.size", 10_000)
    texts = spark.range(40).coalesce(1).selectExpr("concat_ws(' ', transform(sequence(1, 500), k -> concat('w', id, 'x', k))) AS text")
    module.phrase_counts(texts, F.lit("en"), "text", 5, 100, 4_000, 100_000)
    files = [pq.ParquetFile(f).metadata for f in (tmp_path / "shards").glob("*.parquet")]
    rows = [f.row_group(k).num_rows for f in files for k in range(f.num_row_groups)]
    assert sum(rows) == 40 and max(rows) <= 4
