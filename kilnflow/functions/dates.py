"""Date helpers: compact-date parsing with a sentinel and UTC calendar parts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The date that stands for "unknown" in typed date columns.
SENTINEL_DATE = dt.date(9999, 12, 31)

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def compact_date(c: Column, sentinel: dt.date | None = SENTINEL_DATE, strict: bool = False) -> Column:
    """'yyyyMMdd' text of exactly 8 digits that is a real day → date.

    NULL, partial ('202401'), impossible ('20240230') or other text give
    ``sentinel`` (or NULL when it is None).  With ``strict`` a non-NULL text
    that is not such a date fails the job instead.
    """
    t = c.cast("string")
    parsed = F.when(t.rlike(r"^\d{8}$"), F.try_to_date(t, "yyyyMMdd"))
    if strict:
        bad = F.raise_error(F.concat(F.lit("not a yyyyMMdd date: "), t)).cast("date")
        parsed = F.when(t.isNull(), F.lit(None).cast("date")).otherwise(F.coalesce(parsed, bad))
    return parsed if sentinel is None else F.coalesce(parsed, F.lit(sentinel))


def utc_date(ts: Column) -> Column:
    """Calendar day of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_month(ts: Column) -> Column:
    """'yyyy-MM' of an instant in UTC."""
    return F.date_format(utc_date(ts), "yyyy-MM")


def utc_hour_start(ts: Column) -> Column:
    """Start of the UTC hour holding an instant."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_HOUR)) * F.lit(_MICROS_PER_HOUR))


def quarter_label(d: Column) -> Column:
    """'yyyyQn' of a date or timestamp_ntz."""
    return F.concat(F.year(d).cast("string"), F.lit("Q"), F.quarter(d).cast("string"))
