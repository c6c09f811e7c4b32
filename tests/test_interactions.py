"""Interaction signals and onset times against plain-Python versions."""

import io
import math
import os
import random
import zipfile
from collections import Counter, defaultdict
from itertools import combinations

import pyarrow.parquet as pq
import pytest

from kilnflow.jobs import human
from kilnflow.operators.signal import interactions
from tests.sqlcheck import data_dir


def expected_interactions(taken, seen):
    reports = [r for r in taken if taken[r] and seen.get(r)]
    found = {}
    for a, b in combinations(sorted({x for r in reports for x in taken[r]}), 2):
        groups = defaultdict(list)
        for r in reports:
            groups[a in taken[r], b in taken[r]].append(seen[r])
        for term in {t for r in reports for t in seen[r]}:
            having = {g: sum(term in s for s in sets) for g, sets in groups.items()}
            n, observed = len(groups[True, True]), having.get((True, True), 0)
            if observed < 3:
                continue
            without = {g: len(groups[g]) - having.get(g, 0) for g in ((False, False), (True, False), (False, True))}
            expected = omega = None
            if all(without.values()):
                o, p, q = (having[g] / without[g] for g in without)
                expected = n * (1 - 1 / (max(o, p) + max(o, q) - o + 1))
                omega = math.log2((observed + 0.5) / (expected + 0.5))
            found[a, b, term] = (n, observed, expected, omega)
    return found


def test_interactions_equal_counting_by_hand(spark):
    # Made-up reports; drug "e" is only ever taken together with "a".
    rng = random.Random(5)
    taken = {r: {d for d in "abcd" if rng.random() < 0.4} for r in range(150)}
    for r in taken:
        if "a" in taken[r] and r % 2:
            taken[r].add("e")
    seen = {r: {t for t in ("ache", "rash", "rare") if rng.random() < {"ache": 0.5, "rash": 0.2, "rare": 0.03}[t]} for r in taken}
    x = [(r, d) for r in taken for d in taken[r]] * 2  # repeats don't matter
    e = [(r, t) for r in seen for t in seen[r]]
    got = interactions(spark.createDataFrame(x, "r int, d string"), spark.createDataFrame(e, "r int, t string"), "r", "d", "t")
    assert got.columns == ["d_a", "d_b", "t", "reports", "observed", "expected", "omega"]
    got = {tuple(row[:3]): tuple(row[3:]) for row in got.collect()}
    want = expected_interactions(taken, seen)
    assert got.keys() == want.keys() and ("a", "e", "ache") in got
    assert got["a", "e", "ache"][2:] == (None, None)
    for key, values in want.items():
        assert got[key] == pytest.approx(values)


def therapies(path):
    """(primaryid, drug number, start) of every therapy line in the archives."""
    for archive in pq.read_table(path).to_pylist():
        with zipfile.ZipFile(io.BytesIO(archive["content"])) as zf:
            for name in zf.namelist():
                if name.startswith("ASCII") and name.endswith(".txt") and os.path.basename(name)[:4] == "THER":
                    header, *lines = [line.rstrip("\r").split("$") for line in zf.read(name).decode("utf-8", "replace").split("\n")]
                    for line in lines:
                        row = dict(zip(header, line))
                        yield row.get("primaryid"), row.get("dsg_drug_seq"), row.get("start_dt")


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_onset_times_equal_python(spark, sf):
    from tests.test_human_bruteforce import ts

    src, unknown = data_dir(sf), ts(None)
    current = {r.primaryid for r in human.human_latest_case_version(spark, src).collect()}
    events, terms, drugs, starts = {}, defaultdict(set), defaultdict(set), {}
    for r in human.human_demographics(spark, src).collect():
        if r.primaryid in current and r.event_dt != unknown:
            events[r.primaryid] = min(r.event_dt, events.get(r.primaryid, unknown))
    for r in human.human_reactions(spark, src).where("pt IS NOT NULL").collect():
        terms[r.primaryid].add(r.pt.strip(" "))
    for r in human.human_drugs(spark, src).collect():
        drugs[r.primaryid, r.drug_seq].add(r.prod_ai.strip(" ").upper())
    for report, number, start in therapies(f"{src}/drug_safety_archives.parquet"):
        if report and number and ts(start) != unknown:
            for drug in drugs.get((int(report), int(number)), ()):
                starts[int(report), drug] = min(ts(start), starts.get((int(report), drug), unknown))
    days = defaultdict(list)
    for (report, drug), start in starts.items():
        if drug != "N/A" and report in events and start <= events[report]:
            for term in terms[report]:
                days[drug, term].append((events[report] - start).days)
    want = Counter()
    for key, values in days.items():
        values.sort()
        want[*key, len(values), *(values[math.ceil(len(values) * q / 4) - 1] for q in (1, 2, 3))] += 1
    assert Counter(map(tuple, human.human_onset_times(spark, src).collect())) == want and want
