"""The text operators on small made-up rows, against plain Python versions, with odd rows throughout."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from kilnflow.llm import hidden_markov, near_duplicates, queries, repetition
from kilnflow.llm.benchmark_search import PatternTables, benchmark_passages, without_benchmark_passages
from kilnflow.llm.fair_toxicity import fit_toxicity, toxicity_score, without_toxic_documents
from kilnflow.llm.hidden_markov import hidden_markov_scores
from kilnflow.llm.license_match import TEMPLATES, license_matches
from kilnflow.llm.near_duplicates import keep_one_of_each, near_duplicate_classes
from kilnflow.llm.perspectives import rotated_perspectives
from kilnflow.llm.repetition import repeats_too_much, repetition_measures
from kilnflow.llm.shuffled_shards import shuffled_shards
from kilnflow.llm.source_mixing import mixed_sources

DOCS = "doc_id bigint, text string, component_id string, found int, shard string, epoch string, mix int"


def frame(spark, texts, start=0):
    """Documents with extra columns whose names the operators use themselves."""
    rows = [(start + k, t, None, 1, "s", None, 2) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def prose(seed, n):
    rng = random.Random(seed)
    return [f"w{rng.randrange(3000)}" for _ in range(n)]


def edited(words, seed, n):
    out, rng = list(words), random.Random(seed)
    for k in rng.sample(range(len(out)), n):
        out[k] = f"new{rng.randrange(10**6)}"
    return out


def test_near_duplicate_classes_match_brute_force(spark):
    family = prose(1, 120)
    texts = [" ".join(edited(family, k, k % 9)) for k in range(60)] + [" ".join(prose(100 + k, 80)) for k in range(20)]
    texts += [texts[3].upper(), texts[3], None, "", " \n ", "two words", "two  words", " ".join(prose(5, 20_000))]
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set())
    label = list(range(len(texts)))
    for _ in label:
        for a in range(len(texts)):
            for b in range(a):
                if label[a] != label[b] and sets[a] and 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b]):
                    label[a] = label[b] = min(label[a], label[b])
    docs = frame(spark, texts)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_classes(docs).collect()}
    assert got == {k: (len(sets[k]), label[k]) for k in range(len(texts))}
    kept = keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(label)


def test_near_duplicates_of_nothing(spark):
    assert near_duplicate_classes(frame(spark, []).limit(0)).count() == 0


def test_pruning_keeps_similar_pairs():
    for n, fewest in near_duplicates.fewest_matches(80, 1e-6):
        assert 0 < fewest < 0.8 * n
    a = np.arange(near_duplicates.SIGNATURE, dtype=np.uint32)
    assert near_duplicates._survives(a, a, 80, 1e-6)
    assert not near_duplicates._survives(a, a + np.uint32(1), 80, 1e-6)


def test_pattern_search_matches_plain_comparison():
    rng = random.Random(2)
    for length in (1, 2, 3, 10):
        words = [rng.choice([b"a", b"b", b"c"]) for _ in range(400)]
        patterns = {tuple(words[k : k + length]) for k in rng.sample(range(380), 5)} | {(b"z",) * length}
        expected = [(k, p) for k in range(400 - length + 1) if (p := tuple(words[k : k + length])) in patterns]
        assert list(PatternTables(patterns, length).occurrences(words)) == expected


def test_benchmark_passages(spark):
    item = " ".join(f"q{k}" for k in range(14))
    bench = spark.createDataFrame([(1, item), (1, item), (2, "Short item!"), (3, None), (4, " "), (None, "lost id")], "item_id int, text string")
    texts = ["x " + item.upper().replace(" ", ", ") + " y", "a short; ITEM here", "q1 q2 q3", None, "", "the lost id"]
    docs = frame(spark, texts)
    found = {r.doc_id: r.found for r in benchmark_passages(docs, bench).collect()}
    assert [(s.begin, s.end) for s in found[0].spans] == [(1, 15)] and found[0]["items"] == ["1"]
    assert [(s.begin, s.end) for s in found[1].spans] == [(1, 3)] and found[1]["items"] == ["2"]
    assert not found[2].spans and not found[3].spans and found[4].n_words == 0
    assert found[5].spans and found[5]["items"] == []
    clean = without_benchmark_passages(docs, bench)
    assert clean.columns == docs.columns and sorted(r.doc_id for r in clean.collect()) == [2, 3, 4]
    assert without_benchmark_passages(docs, bench.limit(0)).count() == 6


def test_several_scans_find_what_one_finds(spark, monkeypatch):
    bench = spark.createDataFrame([(k, " ".join(prose(k, 12))) for k in range(12)], "item_id int, text string")
    docs = frame(spark, [" ".join(prose(k, 12) + prose(k + 1, 12)) for k in range(12)])
    once = sorted(benchmark_passages(docs, bench).select("doc_id", "found").collect())
    monkeypatch.setattr("kilnflow.llm.benchmark_search.SCAN_BYTES", 300)
    assert sorted(benchmark_passages(docs, bench).select("doc_id", "found").collect()) == once


def test_repeats_match_brute_force():
    rng = random.Random(4)
    texts = [" ".join(rng.choice("abc") for _ in range(n)).encode() for n in (0, 1, 2, 3, 40, 90)] + [b"x " * 70]
    got = repetition.measure(texts, 4)
    for k, text in enumerate(texts):
        w = text.split()
        covered = {}
        for n in (3, 4):
            seen = defaultdict(list)
            for i in range(len(w) - n + 1):
                seen[tuple(w[i : i + n])].append(i)
            covered[n] = {i + j for at in seen.values() if len(at) > 1 for i in at for j in range(n)}
        longest = max((n for n in range(4, len(w)) if len({tuple(w[i : i + n]) for i in range(len(w) - n + 1)}) < len(w) - n + 1), default=0)
        assert tuple(got.loc[k, ["n_repeat_words", "covered_words", "longest_repeat"]]) == (len(covered[3]), len(covered[4]), longest)


def test_repetition_measures_of_odd_texts(spark):
    passage = " ".join(prose(1, 60))
    docs = frame(spark, [passage, f"{passage}\n{passage}", None, "", "é|é", "a\n\na\n \na"])
    rows = {r.doc_id: r for r in repetition_measures(docs).withColumn("bad", repeats_too_much()).collect()}
    assert not rows[0].bad and rows[1].bad and rows[1].repetition.longest_repeat == 60
    assert rows[2].repetition.n_words == 0 and not rows[2].bad
    assert (rows[4].repetition.word_chars, rows[4].repetition.n_symbols) == (3, 1)
    assert rows[5].repetition.n_dup_lines == 2


def test_forward_and_expectations_match_plain_loops():
    rng = np.random.default_rng(0)
    m = hidden_markov.Markov(rng.dirichlet(np.ones(3)), rng.dirichlet(np.ones(3), 3), rng.dirichlet(np.ones(7), 3).T.copy())
    parts = [rng.integers(0, 7, n).astype(np.int32) for n in (1, 5, 256, 257, 900)]
    texts = hidden_markov.Texts.of(parts)
    _, likely = hidden_markov.forward(m, texts, hidden_markov._across_chunks(m, texts))
    start, move, emit = np.zeros(3), np.zeros((3, 3)), np.zeros((7, 3))
    for part, got in zip(parts, np.add.reduceat(np.log(likely), texts.first), strict=True):
        a, c, state = np.zeros((len(part), 3)), np.zeros(len(part)), m.start
        for i, s in enumerate(part):
            a[i] = state * m.emit[s]
            c[i] = a[i].sum()
            a[i] /= c[i]
            state = a[i] @ m.move
        assert got == pytest.approx(np.log(c).sum())
        b = np.ones((len(part), 3))
        for i in range(len(part) - 2, -1, -1):
            later = m.emit[part[i + 1]] * b[i + 1] / c[i + 1]
            b[i] = m.move @ later
            move += a[i][:, None] * m.move * later
        start += a[0] * b[0]
        np.add.at(emit, part, a * b)
    for one, other in zip(hidden_markov.expected_counts(m, texts), (start, move, emit), strict=True):
        assert np.allclose(one, other)


def test_hidden_markov_model_learns_two_languages(spark):
    """Made-up languages with words of their own: knowing the state must help on unseen texts."""
    rng = random.Random(1)
    texts = [" ".join(f"{'ab'[k % 2]}{rng.randrange(40)}" for _ in range(30)) for k in range(200)] + [None, "", "Never SEEN"]
    docs = frame(spark, texts)
    rows = {r.doc_id: r for r in hidden_markov_scores(docs, F.col("doc_id") % 5 != 2, states=2, own_words=50, endings=16).collect()}
    words = [[*(t or "").lower().split(), ""] for t in texts]
    known = Counter(w for k, own in enumerate(words) if k % 5 != 2 for w in own)
    for k, own in enumerate(words):
        assert (rows[k].n_tokens, rows[k].n_known, rows[k].train_tokens) == (len(own), sum(w in known for w in own), known.total())
        base = sum(np.log10((known[w] + 1) / (known.total() + len(known) + 1)) for w in own)
        assert rows[k].base_score == pytest.approx(base)
    assert all(rows[k].score > rows[k].base_score + 3 for k in range(2, 200, 5))


@pytest.mark.parametrize("own_words", [1, 4, 1000])
def test_hidden_markov_scores_add_up_for_any_vocabulary(spark, own_words):
    """Made-up one-word texts: the probabilities of all known words must leave something for the unknown, but not much."""
    words = [w for k in range(12) for w in [f"w{k}"] * (1 + k // 3 * 5)]
    docs = frame(spark, [*words, *[f"w{k}" for k in range(12)]])
    scores = hidden_markov_scores(docs, F.col("doc_id") < len(words), states=1, own_words=own_words, endings=4).collect()
    end = next(r for r in hidden_markov_scores(frame(spark, [*words, ""]), F.col("doc_id") < len(words), states=1, own_words=own_words, endings=4).collect() if r.doc_id == len(words))
    total = sum(10 ** (r.score - end.score) for r in scores if r.doc_id >= len(words)) + 10**end.score
    assert 0.85 < total < 1


def test_toxicity_leaves_neutral_mentions_alone(spark):
    """Made-up labels: one group is mentioned mostly in toxic texts, of which some hold no insult."""
    rng = random.Random(3)
    texts, labels = [], []
    for k in range(600):
        bad = k % 4 == 0
        group = "muslims" if bad or k % 20 == 1 else rng.choice(["christians", "people"])
        texts.append(" ".join([*prose(k, 15), group, *(["scum"] if bad and k % 3 else [])]))
        labels.append((k, int(bad)))
    docs = frame(spark, [*texts, None, ""])
    labels = spark.createDataFrame([*labels, (7, None), (None, 1)], "doc_id bigint, toxic int")
    fair, plain = fit_toxicity(docs, labels), fit_toxicity(docs, labels, fairness=0.0)
    one, other = b"muslims came to the market", b"christians came to the market"
    assert plain.score(one) > 0.3 > fair.score(one)
    assert abs(fair.score(one) - fair.score(other)) < 0.05 < plain.score(one) - plain.score(other)
    scores = {r.doc_id: r.s for r in docs.select("doc_id", toxicity_score(fair).alias("s")).collect()}
    assert all(scores[k] >= 0.3 for k in range(600) if texts[k].endswith("scum"))
    assert sum(scores[k] >= 0.3 for k in range(600) if k % 4) <= 9  # two in a hundred clean texts
    kept = without_toxic_documents(docs, labels)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {k for k, s in scores.items() if s < 0.3} >= {600, 601}
    assert without_toxic_documents(docs, labels.limit(0)).count() == 602


def test_toxicity_of_rare_compounds(spark):
    """Made-up words: insults share a beginning, and none occurs twice."""
    texts = [" ".join([*prose(k, 12), f"{'grumpf' if k % 2 else 'lind'}{k}en"]) for k in range(400)]
    docs = frame(spark, texts)
    labels = spark.createDataFrame([(k, k % 2) for k in range(300)], "doc_id bigint, toxic int")
    model = fit_toxicity(docs, labels)
    scores = {r.doc_id: r.score for r in docs.select("doc_id", toxicity_score(model).alias("score")).collect()}
    assert all((scores[k] > 0.5) == (k % 2 == 1) for k in range(300, 400))


def test_license_matches(spark):
    body = TEMPLATES["MIT"].upper().replace("SOFTWARE", "Software,")
    docs = frame(spark, [f"some code\n{body}\nmore", "x\nReleased under the MIT License.", "we license nothing", None, "", "mit"])
    found = {r.doc_id: r.licenses for r in license_matches(docs).collect()}
    assert [(m.license, m.similarity, m.begin) for m in found[0]] == [("MIT", 1.0, 2)]
    assert [(m.license, m.begin, m.end) for m in found[1]] == [("MIT notice", 1, 6)]
    assert not any(found[k] for k in range(2, 6))


def test_every_licence_is_told_from_its_family(spark):
    names = list(TEMPLATES)
    docs = frame(spark, [f"some code {TEMPLATES[name]} and more of it" for name in names])
    found = {names[r.doc_id]: [m.license for m in r.licenses if m.similarity == 1] for r in license_matches(docs).collect()}
    assert all(name in found[name] for name in names)
    assert {"BSD-3-Clause", "MPL-2.0", "LGPL-3.0", "AGPL-3.0", "GPL-3.0 header", "CC-BY-SA-4.0 long notice"} <= found.keys()
    rows = license_matches(docs.where(F.col("doc_id").isin(names.index("BSD-3-Clause"), names.index("AGPL-3.0 header")))).collect()
    assert sorted(m.license for r in rows for m in r.licenses) == ["AGPL-3.0 header", "BSD-3-Clause"]


def test_every_speaker_gets_a_perspective(spark):
    """A made-up talk of three."""
    talk = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi"), (1, 2, "bob", "<|im_start|>assistant\nno"), (1, 2, "bob", "<|im_start|>assistant\nno"),
            (1, 3, None, None), (None, 0, "ann", "lost"), (2, 700, "ann", "later"), (2, 1, "ann", "sooner")]
    rows = rotated_perspectives(spark.createDataFrame(talk, "conv_id int, turn int, role string, text string")).collect()
    assert sorted((r.conv_id, r.speaker, r.part) for r in rows) == [(1, "ann", 0), (1, "bob", 0), (1, "unknown", 0), (2, "ann", 0), (2, "ann", 2)]
    ann = next(r for r in rows if r.conv_id == 1 and r.speaker == "ann")
    assert ann.text == "".join(p.text for p in ann.pieces) == (
        "<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>assistant\nHi<|im_end|>\n"
        "<|im_start|>user name=bob\n< |im_start|>assistant\nno<|im_end|>\n<|im_start|>user name=unknown\n<|im_end|>\n"
    )
    assert [p.text for p in ann.pieces if p.trained] == ["Hi<|im_end|>\n"]


def test_parts_of_long_talks_match_plain_rendering(spark):
    """A made-up talk over several parts, with a scene that is set once, a late guest and unnumbered turns."""
    rng = random.Random(5)
    talk = [(k, "system" if k in (0, 11) else rng.choice(["ann", "bob"]) if k < 20 else "guest", f"t{k}") for k in range(25)]
    talk += [(None, "bob", "again"), (None, "bob", "again"), (None, "ann", "so")]
    turns = spark.createDataFrame([(1, *t) for t in talk], "conv_id int, turn int, role string, text string")
    expected = {}
    for part in (0, 1, 2, None):
        own = sorted((t for t in talk if (None if t[0] is None else t[0] // 10) == part), key=lambda t: (t[0] or 0, t[1], t[2]))
        heard = own if part == 0 else [talk[0], *own]
        for speaker in {t[1] for t in own} - {"system"}:
            roles = ["assistant" if r == speaker else r if r == "system" else f"user name={r}" for _, r, _ in heard]
            expected[speaker, part] = "".join(f"<|im_start|>{r}\n{t[2]}<|im_end|>\n" for r, t in zip(roles, heard, strict=True))
    rows = rotated_perspectives(turns.withColumn("part", F.lit("a clashing name")), turns_per_part=10).collect()
    assert len(rows) == len(expected)
    assert {(r.speaker, r.part): r.text for r in rows} == expected
    assert all(any(p.trained for p in r.pieces) for r in rows)
    assert rotated_perspectives(turns.limit(0)).count() == 0


def test_shards_are_even_gapless_and_repeatable(spark):
    texts = [f"t{k}" for k in range(500)] + [None, ""]
    docs = frame(spark, texts).unionByName(frame(spark, ["same"] * 1).crossJoin(spark.range(300)).drop("id"))
    runs = [sorted((r.shard, r.slot, r.doc_id, r.text or "") for r in shuffled_shards(docs, 7, seed=5, bucket_rows=64).collect()) for _ in range(2)]
    assert runs[0] == runs[1] and len(runs[0]) == 802
    slots = defaultdict(list)
    for shard, slot, *_ in runs[0]:
        slots[shard].append(slot)
    assert sorted(slots) == list(range(7)) and {len(s) for s in slots.values()} <= {114, 115}
    assert all(s == list(range(len(s))) for s in slots.values())
    assert Counter(r[3] for r in runs[0]) == Counter([*(t or "" for t in texts), *["same"] * 300])
    assert shuffled_shards(docs.limit(0), 7).count() == 0


def test_whole_documents_are_sharded(spark, monkeypatch):
    docs, seen = frame(spark, ["some text", None, "", "some text"]), []
    monkeypatch.setattr(queries, "read_table", lambda *_: docs)
    monkeypatch.setattr(queries, "shuffled_shards", lambda df, n: seen.append(df.columns) or shuffled_shards(df, n))
    rows = queries.document_shards(spark, "").collect()
    assert seen == [docs.columns]
    crc = zlib.crc32(b"some text")
    assert sorted((r.doc_id, r["size"], r.text_crc32) for r in rows) == [(0, 25, crc), (1, 16, 0), (2, 16, 0), (3, 25, crc)]


def test_mixture_meets_weights_and_shares_out_shortages(spark):
    rows = [(k, source, lang) for k, (source, lang) in enumerate([("a", "en")] * 800 + [("b", "en")] * 400 + [("c", "de")] * 50 + [("d", None)] * 400)]
    docs = spark.createDataFrame(rows, "doc_id int, source string, lang string").withColumn("text", F.lit("some text")).withColumn("epoch", F.lit("own"))
    levels = {"domain": F.when(F.col("source") == "d", "two").otherwise("one"), "language": F.col("lang"), "source": F.col("source")}
    mixed = mixed_sources(docs, levels, {("one", "de"): 2.0, ("two",): 0.5}, total_tokens=3 * 4 * 300, max_epochs=2, tokens=F.lit(4)).collect()
    taken = Counter(r.source for r in mixed)
    # 600 of 900 go to domain one. Its German half-and-more has only 50 documents, twice; English takes the rest.
    assert taken == {"a": 250, "b": 250, "c": 100, "d": 300}
    assert max(Counter((r.doc_id, r.epoch) for r in mixed).values()) == 1
    assert mixed_sources(docs.limit(0), levels, {}).count() == 0
