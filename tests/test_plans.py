"""Physical plans: the silver models stay shuffle-free, top-N trims before the shuffle."""

import contextlib
import datetime as dt
import io

from pyspark.sql import functions as F

from kilnflow.operators import keep_first
from kilnflow.plans import vet as m


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def raw(spark):
    # A made-up stored report for the test.
    rows = [("h1", dt.datetime(2024, 1, 1), '{"unique_aer_id_number": "A", "drug": []}')]
    return spark.createDataFrame(rows, "_hash_id string, _created_at timestamp, raw_payload string")


def test_silver_models_do_not_shuffle(spark):
    stg = m.stg_payload(raw(spark))
    for model in (m.events, m.drugs, m.reactions, m.outcomes):
        assert "Exchange" not in plan_of(model(stg)), model.__name__


def test_keep_first_limits_groups_before_the_shuffle(spark):
    df = spark.range(100).select((F.col("id") % 7).alias("k"), F.col("id").alias("v"))
    plan = plan_of(keep_first(df, ["k"], [F.col("v").desc()]))
    assert "WindowGroupLimit" in plan


def test_first_batch_dedupe_reads_its_input_once(spark):
    from kilnflow.operators import earliest_batch_rows

    df = spark.range(1000).select(
        (F.col("id") % 37).cast("string").alias("h"), (F.col("id") % 5).alias("batch"), F.col("id").alias("v")
    ).select("h", "batch", F.col("h").alias("payload"))
    out = earliest_batch_rows(df, "h", ["batch"])
    out.collect()
    assert "ReusedExchange" in plan_of(out)


def test_a_filter_after_first_batch_dedupe_does_not_read_its_input_again(spark):
    from kilnflow.operators import earliest_batch_rows

    df = spark.range(1000).select(
        (F.col("id") % 37).cast("string").alias("h"), (F.col("id") % 5).alias("batch"), (F.col("id") % 37).alias("v")
    )
    out = earliest_batch_rows(df, "h", ["batch"]).where("v > 30")
    assert {r.v for r in out.collect()} == set(range(31, 37))
    assert "ReusedExchange" in plan_of(out)


def test_a_dimension_parses_the_feed_once(spark):
    from kilnflow.jobs.vet import raw_reports

    body = '{"results": [{"unique_aer_id_number": "A", "animal": {"species": "Dog"}}]}'  # made up for the test
    pages = spark.createDataFrame(
        [(1, dt.datetime(2024, 1, 1), 200, body)], "page_id bigint, fetched_at timestamp, http_status int, body string"
    )
    dim = m.dim_animal(m.events(m.stg_payload(raw_reports(pages))))
    assert [r.species for r in dim.collect()] == ["Dog"]
    plan = plan_of(dim)
    assert "ReusedExchange" in plan
    # No NULL check computes keys from the report text.
    assert not [line for line in plan.splitlines() if "Filter" in line and "parseJson" in line]


def test_archive_lines_are_split_once_however_many_fields_are_used(spark):
    from kilnflow.jobs.human import raw_rows
    from kilnflow.plans.human import demographics
    from kilnflow.sources.archives import TABLE_COLUMNS

    header, line = "$".join(TABLE_COLUMNS["DEMO"]), "$".join(["11", "1", "2"] + [""] * 22)  # made up for the test
    lines = spark.createDataFrame(
        [("a.zip", dt.datetime(2024, 1, 1), "DEMO", header, line)],
        "archive_name string, received_at timestamp, table_name string, header string, line string",
    )
    typed = demographics(raw_rows(None, "DEMO", TABLE_COLUMNS["DEMO"], lines=lines)).where("gender = 'n/a' AND caseid > 0")
    assert [(r.primaryid, r.caseid, r.caseversion, r.age) for r in typed.collect()] == [(11, 1, 2, -1)]
    # Once for the key hash, which both sides of the search for the first archive share, and once for the fields.
    final = plan_of(typed).split("== Initial Plan ==")[0]
    assert final.count("split(line") == 2
