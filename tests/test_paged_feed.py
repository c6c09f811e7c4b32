"""The paged feed source replays recorded responses from file:// URLs, in parallel tasks."""

import os

import pyarrow.parquet as pq

from kilnflow.sources.paged_feed import register_paged_feed
from tests.sqlcheck import data_dir


def test_replays_recorded_pages(spark, tmp_path):
    pages = pq.read_table(os.path.join(data_dir("sf0.01"), "vet_report_pages.parquet")).to_pylist()
    recorded = {}
    for p in pages:
        if p["body"] is not None and p["http_status"] == 200:
            (tmp_path / f"page_{p['requested_skip']}.json").write_text(p["body"], encoding="utf-8")
            recorded[p["requested_skip"]] = p["body"]
    stop = max(p["requested_skip"] for p in pages) + 200
    register_paged_feed(spark)
    df = (
        spark.read.format("paged_json_feed")
        .option("url", f"file://{tmp_path}/page_{{skip}}.json")
        .option("stop", stop)
        .option("pages_per_task", 3)
        .option("retries", 0)
        .load()
    )
    assert df.rdd.getNumPartitions() == -(-stop // 300)
    rows = {r.requested_skip: r for r in df.collect()}
    assert sorted(rows) == list(range(0, stop, 100))
    for skip, r in rows.items():
        if skip in recorded:
            assert (r.http_status, r.body) == (200, recorded[skip])
        else:
            assert (r.http_status, r.body) == (404, None)
    assert [rows[s].page_id for s in sorted(rows)] == list(range(len(rows)))
