"""Casts that behave the same whether or not ANSI mode is on.

Every helper states what happens to junk explicitly (NULL, a default or a
failed job) instead of inheriting the session's cast mode.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_NUMBER = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"


def parse_number(c: Column) -> Column:
    """Text of a decimal number → double; anything else, NaN and Infinity too, → NULL."""
    return F.when(c.rlike(_NUMBER), F.trim(c)).try_cast("double")


def decode_flag(c: Column, true: str = "t", false: str = "f") -> Column:
    """``true`` → True, ``false`` → False, anything else (NULL too) → NULL.

    The comparison is exact and case-sensitive; a boolean cast would also
    accept ``T``, ``true`` or ``yes``.
    """
    return F.when(c == F.lit(true), F.lit(True)).when(c == F.lit(false), F.lit(False))


def rounded_int(c: Column, default: int | None = -1, strict: bool = False) -> Column:
    """Decimal text → int, rounding half away from zero ('72.5' → 73).

    NULL, junk and out-of-range text give ``default``; with ``strict`` junk
    and out-of-range text fail the job (NULL still gives ``default``).
    """
    num = F.when(c.rlike(_NUMBER), F.trim(c)).try_cast("decimal(38,10)")
    out = F.round(num, 0).try_cast("int")
    if strict:
        bad = F.raise_error(F.concat(F.lit("not a number: "), c)).cast("int")
        out = F.when(c.isNull(), F.lit(None).cast("int")).otherwise(F.coalesce(out, bad))
    return out if default is None else F.coalesce(out, F.lit(default))


def fill_defaults(df: DataFrame, defaults: dict[str, object]) -> DataFrame:
    """Replace NULL in each named column with its default, in one projection."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in defaults.items()})


def strict_bigint(c: Column, what: str) -> Column:
    """Text of digits → bigint; NULL stays NULL; any other text (or an overflow) fails the job."""
    parsed = F.when(c.rlike(r"^\d+$"), c).try_cast("bigint")
    return F.when(c.isNull(), F.lit(None).cast("bigint")).otherwise(
        F.coalesce(parsed, F.raise_error(F.concat(F.lit(f"{what} is not an integer: "), c)).cast("bigint"))
    )


def parse_money(c: Column) -> Column:
    """'$1,234.50' → 1234.5; text that is not a number after removing '$' and ',' → NULL."""
    stripped = F.regexp_replace(c, r"[$,]", "")
    return F.when(stripped.rlike(_NUMBER), F.trim(stripped)).try_cast("double")


def parse_signed_int(c: Column) -> Column:
    """Trimmed text of an optional sign and digits → int; anything else → NULL."""
    t = F.trim(c)
    return F.when(t.rlike(r"^[+-]?\d+$"), t).try_cast("int")


def parse_utc_timestamp(c: Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss' or ISO-8601 'yyyy-MM-ddTHH:mm:ss[.f]Z' → UTC instant.

    The result does not depend on the session time zone.  Other text, and
    impossible dates, give NULL.
    """
    pat = r"^(\d{4})-(\d{2})-(\d{2})(?: |T)(\d{2}):(\d{2}):(\d{2}(?:\.\d{1,6})?)(Z?)$"
    t = F.trim(c)
    ok = t.rlike(pat) & (t.contains("T") == F.regexp_extract(t, pat, 7).eqNullSafe(F.lit("Z")))

    def part(i: int, typ: str) -> Column:
        return F.regexp_extract(t, pat, i).try_cast(typ)

    ts = F.try_make_timestamp(
        part(1, "int"), part(2, "int"), part(3, "int"), part(4, "int"), part(5, "int"),
        part(6, "decimal(8,6)"), F.lit("UTC"),
    )
    return F.when(ok, ts)
