"""Feed fetching, payload profile, failing rows, line listing and lost corrections against plain-Python results."""

import io
import json
import zipfile
from collections import Counter

import pytest

from kilnflow.jobs import human, vet
from kilnflow.session import new_work_dir
from kilnflow.sources.recorded_feed import replay_fetch
from tests.sqlcheck import assert_same, data_dir, duck


def test_fetch_equals_sql_and_can_be_landed(spark):
    src, root = data_dir("sf0.01"), new_work_dir(spark, "fetch")
    pages = vet.fetch_feeds(spark, spark.read.parquet(f"{src}/vet_feed_responses.parquet"), root)
    assert pages.select("page_id").distinct().count() == pages.count() > 0
    assert_same(pages.drop("page_id", "fetched_at"), duck(src), vet.FETCHED_PAGES_SQL)
    assert vet.vet_feed_load(spark, root).count() > 0


def test_fetch_ends_at_first_404_or_missing_answer(spark):
    # Made-up feeds: a has an error on its way, b a gap, c no first page, d another page size.
    answers = {"a": {0: 200, 100: 503, 200: 404, 300: 200}, "b": {0: 200, 200: 200}, "c": {100: 200}}
    rows = [(f"x/{f}?skip={s}&limit=100", code, None) for f, pages in answers.items() for s, code in pages.items()]
    rows.append(("x/d?skip=0&limit=1", 200, "{}"))
    got = replay_fetch(spark.createDataFrame(rows, "url string, http_status int, body string"))
    assert {r.url for r in got.collect()} == {f"x/{p}&limit=100" for p in ("a?skip=0", "a?skip=100", "a?skip=200", "b?skip=0")}


def test_payload_profile(spark):
    src = data_dir("odd")
    reports, values = Counter(), Counter()

    def walk(value, path, found):
        kinds = [("object", dict), ("array", list), ("string", str), ("boolean", bool), ("null", type(None))]
        if path:
            found[path, next((name for name, kind in kinds if isinstance(value, kind)), "number")] += 1
        if isinstance(value, dict):
            for key, inner in value.items():
                walk(inner, f"{path}.{key}" if path else key, found)
        if isinstance(value, list):
            for inner in value:
                walk(inner, f"{path}[]", found)

    for row in vet.vet_feed_load(spark, src).collect():
        found = Counter()
        walk(json.loads(row.raw_payload), "", found)
        reports.update(found.keys())
        values.update(found)
    got = {(r.path, r.json_type): (r.reports, r.occurrences) for r in vet.vet_payload_profile(spark, src).collect()}
    assert got == {key: (reports[key], n) for key, n in values.items()}


def _zip(**members):
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        for name, lines in members.items():
            z.writestr(f"ASCII/{name}24Q1.txt", "\r\n".join(lines) + "\r\n")
    return out.getvalue()


def test_line_listing_and_lost_corrections(spark, tmp_path):
    # Made-up archives: the second delivers the first again with a corrected dose, a new column and a new reaction.
    demo = ["primaryid$caseid$caseversion$init_fda_dt$fda_dt", "11$1$1$20240101$20240102", "21$2$1$20240101$20240103"]
    first = _zip(
        DEMO=demo,
        DRUG=["primaryid$caseid$drug_seq$role_cod$drugname$prod_ai$dose_amt", "11$1$1$PS$A$ zinc$5", "11$1$2$SS$B$N/A$5"],
        REAC=["primaryid$caseid$pt", "11$1$Rash", "11$1$Ache"],
        OUTC=["primaryid$caseid$outc_cod", "11$1$HO"],
        THER=["primaryid$caseid$dsg_drug_seq$start_dt", "11$1$1$20240230", "11$1$1$20240105", "11$1$1$202301"],
        INDI=["primaryid$caseid$indi_drug_seq$indi_pt", "11$1$1$Pain", "11$1$1$"],
    )
    second = _zip(
        DEMO=[demo[0] + "$note", demo[1] + "$", demo[2] + "$late"],
        DRUG=["primaryid$caseid$drug_seq$role_cod$drugname$prod_ai$dose_amt", "11$1$1$PS$A$ zinc$6", "11$1$2$SS$B$N/A$5"],
        REAC=["primaryid$caseid$pt", "11$1$Rash", "11$1$Fever"],
        INDI=["primaryid$caseid$indi_drug_seq$indi_pt", "11$1$1$Pain", "11$1$1$Cold"],
    )
    spark.createDataFrame([("q1.zip", 1, first), ("q1_rev.zip", 2, second)], "archive_name string, t long, content binary").selectExpr(
        "archive_name", "timestamp_seconds(t) AS received_at", "content"
    ).write.parquet(f"{tmp_path}/drug_safety_archives.parquet")
    lost = human.human_lost_corrections(spark, str(tmp_path)).collect()
    assert sorted((r.archive_name, r.table_name, r.primaryid, r.line) for r in lost) == [
        ("q1_rev.zip", "SRC_DEMO", "21", "21$2$1$20240101$20240103$late"),
        ("q1_rev.zip", "SRC_DRUG", "11", "11$1$1$PS$A$ zinc$6"),
    ]
    one, two = human.human_case_line_listing(spark, str(tmp_path)).orderBy("caseid").collect()
    assert (one.ingredients, one.indications, one.reactions, one.outcomes) == (["ZINC"], ["Cold", "Pain"], ["Ache", "Fever", "Rash"], ["HO"])
    assert str(one.first_therapy) == "2024-01-05"
    assert (two.primaryid, two.ingredients, two.indications, two.reactions, two.outcomes, two.first_therapy) == (21, [], [], [], [], None)


def test_lost_corrections_never_exceed_skipped_rows(spark):
    src = data_dir("sf0.01")
    lost = Counter((r.archive_name, r.table_name) for r in human.human_lost_corrections(spark, src).collect())
    skipped = {(r.archive_name, r.table_name): r.skipped for r in human.human_archive_load(spark, src).collect()}
    assert lost and all(n <= skipped[key] for key, n in lost.items())
