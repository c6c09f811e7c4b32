"""Column profiles count what is missing, what stands for it, and estimate distinct values."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from kilnflow.quality.columns import column_profile


def test_profile_of_every_kind_of_column(spark):
    last = dt.datetime(9999, 12, 31, 5)
    rows = [
        ("n/a", -1, -1.0, dt.date(9999, 12, 31), last, True, None),
        ("N/A", 0, 1.5, dt.date(2024, 1, 1), dt.datetime(2024, 1, 1), False, None),
        ("", None, None, None, None, None, None),
        ("UNK", -1, 1.5, dt.date(2024, 1, 1), last, True, None),
    ]
    df = spark.createDataFrame(rows, "a text string, n int, x double, d date, t timestamp_ntz, b boolean, none string".replace("a text", "`a text`"))
    df = df.withColumn("v", F.parse_json(F.lit('"n/a"'))).withColumn("loaded", F.lit(1))
    got = {r.column_name: tuple(r)[1:] for r in column_profile(df, ("loaded",)).collect()}
    assert got == {
        "a text": (4, 0, 2, 4.0), "n": (4, 1, 2, 2.0), "x": (4, 1, 1, 2.0), "d": (4, 1, 1, 2.0), "t": (4, 1, 2, 2.0),
        "b": (4, 1, 0, 2.0), "none": (4, 4, 0, 0.0), "v": (4, 0, 0, None), "loaded": (4, 0, 0, None),
    }
    assert {tuple(r)[1:4] for r in column_profile(df.where("n = 7")).collect()} == {(0, 0, 0)}


def test_estimates_are_close(spark):
    found = column_profile(spark.range(200_000).select((F.col("id") % 50_000).alias("k"))).first()
    assert found.est_distinct == pytest.approx(50_000, rel=0.03)
