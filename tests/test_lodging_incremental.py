"""The cursor-based review load: cutoffs, empty targets, schema checks and replays."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from kilnflow.jobs import lodging as jobs
from kilnflow.session import new_work_dir


def d(day):
    return dt.datetime(2024, 1, day, tzinfo=dt.timezone.utc)


def reviews(spark, rows):
    # Made-up reviews for the test.
    return spark.createDataFrame(
        rows, "listing_id bigint, date timestamp, reviewer_name string, comments string, sentiment string, loaded_at timestamp"
    )


def test_strictly_after_stored_maximum(spark):
    rows = [(1, d(10), "a", "ok", None, d(11))] + [
        (1, d(9), "b", "late", None, d(12)), (1, d(10), "c", "same", None, d(12)),
        (1, d(11), "e", "new", None, d(12)), (1, None, "f", "nodate", None, d(12)), (1, d(13), "g", None, None, d(12)),
    ]
    df = reviews(spark, rows)
    got = sorted(r.reviewer_name for r in jobs.fact_reviews(df).collect())
    assert got == ["a", "e"]
    root = new_work_dir(spark, "test_reviews")
    jobs.apply_review_loads(spark, df.where(F.col("loaded_at") == d(11)), f"{root}/fact")
    jobs.apply_review_loads(spark, df.where(F.col("loaded_at") == d(12)), f"{root}/fact")
    stored = sorted(r.reviewer_name for r in spark.read.parquet(f"{root}/fact").collect())
    assert stored == ["a", "e"]
    jobs.apply_review_loads(spark, df, f"{root}/fact")
    assert spark.read.parquet(f"{root}/fact").count() == 2


def test_first_load_takes_everything_with_text(spark):
    rows = [(1, None, "a", "x", None, d(2)), (1, d(5), "b", "", None, d(2)), (1, d(5), "b", "", None, d(2)),
            (1, d(3), "c", None, None, d(2))]
    got = sorted(r.reviewer_name for r in jobs.fact_reviews(reviews(spark, rows)).collect())
    assert got == ["a", "b", "b"]


def test_only_null_dates_stored_then_any_date_loads(spark):
    rows = [(1, None, "a", "x", None, d(2)), (1, d(1), "b", "y", None, d(3)), (1, None, "c", "z", None, d(3))]
    got = sorted(r.reviewer_name for r in jobs.fact_reviews(reviews(spark, rows)).collect())
    assert got == ["a", "b"]


def test_schema_change_is_refused(spark):
    root = new_work_dir(spark, "test_reviews_schema")
    df = reviews(spark, [(1, d(1), "a", "x", None, d(2))])
    jobs.apply_review_loads(spark, df, f"{root}/fact")
    changed = df.withColumn("listing_id", F.col("listing_id").cast("string"))
    with pytest.raises(ValueError):
        jobs.apply_review_loads(spark, changed, f"{root}/fact")
    assert spark.read.parquet(f"{root}/fact").count() == 1


def test_refresh_twice_adds_nothing(spark):
    from tests.sqlcheck import data_dir

    root = new_work_dir(spark, "test_lodging_refresh")
    first = {r.model: r.rows for r in jobs.refresh(spark, data_dir("sf0.001"), root).collect()}
    second = {r.model: r.rows for r in jobs.refresh(spark, data_dir("sf0.001"), root).collect()}
    assert first == second
    assert first["lodging_fact_reviews"] == jobs.lodging_fact_reviews(spark, data_dir("sf0.001")).count()
