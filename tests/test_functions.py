"""Column helpers on small hand-built rows, including odd ones."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from kilnflow.functions import (
    compact_date,
    decode_flag,
    parse_money,
    parse_signed_int,
    parse_utc_timestamp,
    rounded_int,
    strict_bigint,
    utc_date,
    utc_hour_start,
)


def one_col(spark, values, typ="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {typ}")


def col_values(df, expr):
    return [r[0] for r in df.select(expr).collect()]


def test_rounded_int_rounds_half_away_from_zero(spark):
    df = one_col(spark, ["72.5", "0.4", None, "abc", "7O", "-2.5", " 3 ", "1e2"])
    assert col_values(df, rounded_int(F.col("v"))) == [73, 0, -1, -1, -1, -3, 3, 100]


def test_compact_date_needs_eight_digits_and_a_real_day(spark):
    df = one_col(spark, ["20240229", "20240230", "202402", None, "2024011", "x2024010"])
    s = dt.date(9999, 12, 31)
    assert col_values(df, compact_date(F.col("v"))) == [dt.date(2024, 2, 29), s, s, s, s, s]


def test_parse_money(spark):
    df = one_col(spark, ["$90.00", "$1,200.00", "free", "TBD", "$", None])
    assert col_values(df, parse_money(F.col("v"))) == [90.0, 1200.0, None, None, None, None]


def test_minimum_nights_text(spark):
    df = one_col(spark, ["0", "3", "-2", "x", "1.5", "", None, " 4 "])
    assert col_values(df, parse_signed_int(F.col("v"))) == [0, 3, -2, None, None, None, None, 4]


def test_decode_flag_is_exact(spark):
    df = one_col(spark, ["t", "f", "T", "true", "", None])
    assert col_values(df, decode_flag(F.col("v"))) == [True, False, None, None, None, None]


def test_parse_utc_timestamp_ignores_session_zone(spark):
    df = one_col(spark, ["2024-01-02 03:04:05", "2024-01-02T03:04:05Z", "n/a", "", None, "2024-02-30 00:00:00"])
    got = col_values(df, F.unix_micros(parse_utc_timestamp(F.col("v"))))
    expect = int(dt.datetime(2024, 1, 2, 3, 4, 5, tzinfo=dt.timezone.utc).timestamp() * 1_000_000)
    assert got == [expect, expect, None, None, None, None]


def test_strict_bigint_fails_on_junk(spark):
    ok = one_col(spark, ["12", None])
    assert col_values(ok, strict_bigint(F.col("v"), "id")) == [12, None]
    bad = one_col(spark, ["12", "x1"])
    with pytest.raises(Exception):
        bad.select(strict_bigint(F.col("v"), "id")).collect()


def test_utc_calendar_parts(spark):
    ts = dt.datetime(2024, 3, 1, 23, 30, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(ts,)], "v timestamp")
    assert col_values(df, utc_date(F.col("v"))) == [dt.date(2024, 3, 1)]
    hour = col_values(df, F.unix_micros(utc_hour_start(F.col("v"))))[0]
    assert hour == int(dt.datetime(2024, 3, 1, 23, tzinfo=dt.timezone.utc).timestamp() * 1_000_000)


def test_strict_variants_fail_on_junk(spark):
    ok = one_col(spark, ["20240101", None])
    assert col_values(ok, compact_date(F.col("v"), strict=True)) == [dt.date(2024, 1, 1), dt.date(9999, 12, 31)]
    with pytest.raises(Exception):
        one_col(spark, ["202401"]).select(compact_date(F.col("v"), strict=True)).collect()
    assert col_values(one_col(spark, ["72.5", None]), rounded_int(F.col("v"), strict=True)) == [73, -1]
    with pytest.raises(Exception):
        one_col(spark, ["abc"]).select(rounded_int(F.col("v"), strict=True)).collect()


def test_fill_defaults(spark):
    from kilnflow.functions import fill_defaults

    df = spark.createDataFrame([(None, None), ("x", 3)], "a string, b int")
    assert [tuple(r) for r in fill_defaults(df, {"a": "n/a", "b": -1}).collect()] == [("n/a", -1), ("x", 3)]


def test_report_numbers_accept_only_numbers(spark):
    """Made-up reports: what is not a number in a number field becomes -1."""
    import json

    from kilnflow.plans import vet

    expected = [(True, -1.0, -1), ("NaN", -1.0, -1), ("Infinity", -1.0, -1), ("10d", -1.0, -1), (2.7, 2.7, -1),
                ("2.7", 2.7, -1), ("10", 10.0, 10), (10, 10.0, 10), (None, -1.0, -1)]
    for value, as_double, as_int in expected:
        report = {
            "unique_aer_id_number": "r", "animal": {"age": {"min": value}}, "number_of_animals_affected": value,
            "drug": [{"dose": {"numerator": value, "denominator": 1}, "active_ingredients": [{"name": "a"}]}],
            "reaction": [{"number_of_animals_affected": value}], "outcome": [{"number_of_animals_affected": value}],
        }
        raw = spark.createDataFrame([("h", None, json.dumps(report))], "_hash_id string, _created_at timestamp, raw_payload string")
        stg = vet.stg_payload(raw)
        event = vet.events(stg).first()
        assert (event.age, event.number_of_animals_affected) == (as_double, as_int), value
        assert vet.drugs(stg).first().dose == as_double, value
        assert vet.reactions(stg).first().number_of_animals_affected == as_int, value
        assert vet.outcomes(stg).first().number_of_animals_affected == as_int, value
