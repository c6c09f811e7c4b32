"""Current versions, corrected archives and repaired facts, against plain Python over whole tables."""

import io
import json
import re
import zipfile
from collections import Counter

from pyspark.sql import functions as F

from kilnflow.jobs import human, lodging, vet
from kilnflow.session import new_work_dir, read_table
from kilnflow.sources.feed import page_reports_of
from tests.sqlcheck import data_dir


def test_current_report_versions(spark):
    src = data_dir("sf0.001")
    current = {}
    pages = read_table(spark, src, "vet_report_pages").orderBy("fetched_at", "page_id").collect()
    for page in pages:
        for report in (page_reports_of(page.body)[1] or []) if page.http_status == 200 else []:
            if report["unique_aer_id_number"] is not None:
                current[report["unique_aer_id_number"]] = (page.page_id, page.fetched_at, report["raw_payload"])
    got = vet.vet_current_reports(spark, src).collect()
    assert {r[0]: tuple(r[1:]) for r in got} == current and len(got) == len(current) > 0


def test_polls_land_every_page_once(spark):
    # Made-up answers of two feeds; the second answer of feed a is still missing at the first poll.
    def answer(feed, skip, status, *ids):
        body = json.dumps({"results": [{"unique_aer_id_number": i} for i in ids]}) if status == 200 else None
        return f"https://x/{feed}?skip={skip}&limit=100", status, body

    answers = [
        answer("a", 0, 200, "1"), answer("a", 200, 200, "3"), answer("b", 0, 500), answer("b", 100, 200, "1", "4"),
        answer("b", 200, 404), answer("b", 300, 200, "never"), answer("a", 100, 200, "2"),
    ]
    df = spark.createDataFrame(answers, "url string, http_status int, body string")
    root = new_work_dir(spark, "test_polls")
    seen = []
    for polled in (df.where("url NOT LIKE '%a?skip=100%'"), df, df):
        stored = vet.poll_feeds(spark, polled, root).read()
        seen.append(sorted(r.unique_aer_id_number for r in stored.collect()))
    assert seen == [["1", "4"], ["1", "2", "3", "4"], ["1", "2", "3", "4"]]
    fetched = [r.url for r in spark.read.parquet(f"{root}/pages").select("url").collect()]
    assert len(fetched) == len(set(fetched)) == 6


def plain_corrections(archives):
    rows = []
    for a in archives:
        with zipfile.ZipFile(io.BytesIO(a.content)) as members:
            for name in members.namelist():
                kind = re.fullmatch(r"ASCII/(DEMO|DRUG|REAC|OUTC)\d\dQ\d\.txt", name)
                if kind:
                    header, *lines = members.read(name).decode().replace("\r\n", "\n").split("\n")
                    at = header.split("$").index("primaryid")
                    rows += [(f"SRC_{kind[1]}", x.split("$")[at] or None, (a.received_at, a.archive_name), x) for x in lines if x]
    latest = {}
    for table, primaryid, archive, _ in rows:
        latest[table, primaryid] = max(archive, latest.get((table, primaryid), archive))
    return Counter((t, p, a[1], x) for t, p, a, x in rows if p is None or latest[t, p] == a)


def test_redelivered_reports_replace_earlier_ones(spark):
    src = data_dir("sf0.001")
    archives = read_table(spark, src, "drug_safety_archives")
    expect = plain_corrections(archives.collect())
    assert Counter(map(tuple, human.human_apply_corrections(spark, src).collect())) == expect
    root = new_work_dir(spark, "test_corrections")
    late = F.crc32("archive_name") % 2 == 0
    for part in (archives.where(late), archives.where(~late), archives.where(late)):
        tables = human.apply_corrections(spark, part, root)
    assert Counter(
        (name, r.primaryid, r.archive_name, r.line) for name, df in tables.items() for r in df.collect()
    ) == expect


def test_backfill_adds_each_lost_review_once(spark):
    src = data_dir("sf0.001")
    reviews = read_table(spark, src, "lodging_reviews")
    stored = Counter(map(tuple, lodging.lodging_fact_reviews(spark, src).collect()))
    texts = {tuple(r) for r in lodging.lodging_stg_reviews(spark, src).where("review_text IS NOT NULL").collect()}
    repaired = Counter(map(tuple, lodging.lodging_fact_reviews_backfill(spark, src).collect()))
    assert repaired == stored + Counter(texts - set(stored))
    path = new_work_dir(spark, "test_backfill")
    assert lodging.backfill_reviews(spark, reviews, path).count() == len(texts)
    assert lodging.backfill_reviews(spark, reviews, path).count() == 0
