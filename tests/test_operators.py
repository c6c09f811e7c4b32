"""Operators against brute-force Python versions on small built rows."""

import random
import statistics

from pyspark.sql import functions as F

from kilnflow.operators import connected_components, disproportionality, earliest_batch_rows, running_sum
from kilnflow.operators.median import exact_median
from kilnflow.operators.signal import _reported
from kilnflow.quality.checks import CheckSpec, quality_report


def test_running_sum_matches_python(spark):
    rng = random.Random(3)
    rows = [(g, i, rng.randint(0, 9)) for g in ("a", "b", None) for i in range(50)]
    df = spark.createDataFrame(rows, "g string, i int, v int").repartition(5)
    got = {(r.g, r.i): r.t for r in running_sum(df, ["i"], "v", "t", group_cols=["g"], base=F.lit(100)).collect()}
    for g in ("a", "b", None):
        acc = 100
        for gg, i, v in rows:
            if gg == g:
                acc += v
                assert got[(g, i)] == acc


def test_running_sum_over_many_ranges(spark):
    n = 2_000_000
    df = spark.range(n, numPartitions=16).select(
        F.pmod(F.col("id") * 7919, F.lit(n)).alias("i"), F.lit(1).alias("v"), F.repeat(F.lit("x"), 60).alias("note")
    )
    assert running_sum(df, ["i"], "v", "t").where(~F.col("t").eqNullSafe(F.col("i") + 1)).count() == 0


def test_components_of_a_long_chain(spark):
    chain = spark.range(1000).select(
        F.col("id").alias("node"), F.explode(F.array(F.col("id"), F.col("id") + 1)).alias("grp")
    )
    labels = connected_components(chain, "node", "grp").select("component", "component_size").distinct().collect()
    assert [tuple(r) for r in labels] == [(0, 1000)]


def test_exact_median_matches_statistics(spark):
    rng = random.Random(5)
    rows = [(g, float(rng.randint(0, 20))) for g in ("x", "y", None) for _ in range(rng.randint(1, 30))]
    rows += [("z", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r.median for r in exact_median(df, ["g"], "v").collect()}
    for g in ("x", "y", None):
        assert got[g] == statistics.median([v for gg, v in rows if gg == g])
    assert "z" not in got


def test_earliest_batch_rows_keeps_first_batch_copies(spark):
    rows = [("h1", 1, "a"), ("h1", 1, "b"), ("h1", 2, "c"), ("h2", 2, "d"), ("h3", 3, "e"), ("h3", 2, "f")]
    df = spark.createDataFrame(rows, "h string, batch int, tag string")
    got = sorted(r.tag for r in earliest_batch_rows(df, "h", ["batch"]).collect())
    assert got == ["a", "b", "d", "f"]


def _union_find(pairs, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_group = {}
    for n, g in pairs:
        if g is not None:
            by_group.setdefault(g, []).append(n)
    for members in by_group.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comp = {}
    for n in nodes:
        comp.setdefault(find(n), []).append(n)
    return {n: (min(ms), len(ms)) for ms in comp.values() for n in ms}


def test_connected_components_matches_union_find(spark):
    rng = random.Random(11)
    nodes = [f"n{i:02d}" for i in range(40)]
    pairs = [(rng.choice(nodes), rng.choice([f"g{j}" for j in range(25)] + [None])) for _ in range(45)]
    # a long chain needs several rounds to settle
    pairs += [(f"c{i:02d}", f"k{i}") for i in range(12)] + [(f"c{i + 1:02d}", f"k{i}") for i in range(12)]
    df = spark.createDataFrame(pairs, "node string, grp string")
    expect = _union_find(pairs, sorted({n for n, _ in pairs}))
    got = {r.node: (r.component, r.component_size) for r in connected_components(df, "node", "grp").collect()}
    assert got == expect


def test_disproportionality_matches_counting(spark):
    rng = random.Random(7)
    reports = range(60)
    x = [(r, rng.choice("ABC")) for r in reports for _ in range(rng.randint(0, 2))]
    e = [(r, rng.choice("pqrs")) for r in reports if r % 7 for _ in range(rng.randint(1, 2))]
    xd = spark.createDataFrame(x, "r int, x string")
    ed = spark.createDataFrame(e, "r int, t string")
    got = {(r.x, r.t): r for r in disproportionality(xd, ed, "r", "x", "t", min_reports=3, with_ror=True).collect()}
    X = {r: {v for rr, v in x if rr == r} for r in reports}
    E = {r: {v for rr, v in e if rr == r} for r in reports}
    both = [r for r in reports if X[r] and E[r]]
    n = len(both)
    for xv in "ABC":
        for tv in "pqrs":
            a = sum(1 for r in both if xv in X[r] and tv in E[r])
            b = sum(1 for r in both if xv in X[r] and tv not in E[r])
            c = sum(1 for r in both if xv not in X[r] and tv in E[r])
            d = n - a - b - c
            if a < 3:
                assert (xv, tv) not in got
                continue
            row = got[(xv, tv)]
            assert (row.a, row.b, row.c, row.d) == (a, b, c, d)
            prr = (a / (a + b)) / (c / (c + d)) if c else None
            ror = (a * d) / (b * c) if b * c else None
            assert (row.prr is None) == (prr is None) and (prr is None or abs(row.prr - prr) < 1e-9)
            assert (row.ror is None) == (ror is None) and (ror is None or abs(row.ror - ror) < 1e-9)


def test_reports_with_exposure_and_event_are_found_once(spark):
    exposures = [(1, "A"), (1, "A"), (2, "A"), (3, "A"), (None, "A"), (4, None), (5, "A")]
    events = [(1, "p"), (2, "p"), (3, "p"), (3, "p"), (None, "p"), (4, "p"), (4, None), (6, "p")]
    xd, ed = spark.createDataFrame(exposures, "r int, x string"), spark.createDataFrame(events, "r int, t string")
    assert [tuple(r) for r in disproportionality(xd, ed, "r", "x", "t").collect()] == [("A", "p", 3, 0, 1, 0, 1.0)]
    _, reported = _reported(xd, ed, "r", "x", "t")
    assert {r.r for r in reported.collect()} == {1, 2, 3, 4}
    assert "Join" not in reported._jdf.queryExecution().optimizedPlan().toString()


def test_quality_report_counts_every_failure(spark):
    rows = [(1, "a", None), (1, None, "x"), (None, None, None), (2, "b", "y")]
    models = {"m": spark.createDataFrame(rows, "id int, name string, more string"), "none": spark.createDataFrame([], "id int")}
    checks = [("m", "id", "unique"), ("m", "id", "not_null"), ("m", "name", "not_null"), ("m", "*", "no_nulls")]
    checks += [("none", "id", "unique"), ("none", "id", "not_null")]
    got = {tuple(r)[:3]: (r.failures, r.status) for r in quality_report(models, [CheckSpec(*c) for c in checks]).collect()}
    assert [got[c][0] for c in checks] == [1, 1, 2, 3, 0, 0]
    assert {status for n, status in got.values() if n} == {"fail"} and got[checks[-1]] == (0, "pass")
