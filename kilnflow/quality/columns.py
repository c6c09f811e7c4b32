"""Profile the columns of a relation: missing values, stand-ins for them, and distinct values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kilnflow.functions.dates import SENTINEL_DATE, utc_date

#: Texts that the models write where a value is missing.
TEXT_STAND_INS = ("n/a", "Unknown", "UNK", "-1")


def is_stand_in(name: str, kind: T.DataType) -> Column:
    """Whether a column holds a value that stands for a missing one."""
    value = F.col(f"`{name}`")
    if isinstance(kind, T.StringType):
        return value.isin(*TEXT_STAND_INS)
    if isinstance(kind, T.NumericType):
        return value == -1
    if isinstance(kind, (T.DateType, T.TimestampNTZType)):
        return value.cast("date") == F.lit(SENTINEL_DATE)
    if isinstance(kind, T.TimestampType):
        return utc_date(value) == F.lit(SENTINEL_DATE)
    return F.lit(False)


def column_profile(df: DataFrame, not_estimated: tuple[str, ...] = ()) -> DataFrame:
    """(column_name, rows, nulls, stand_ins, est_distinct) of every column, from one pass over ``df``.

    ``est_distinct`` comes from a sketch of 16 KB with a standard error of
    0.8 %.  It is NULL for variant columns and those named in
    ``not_estimated``, and 0 for a column without values.
    """

    def measured(field: T.StructField) -> Column:
        value = F.col(f"`{field.name}`")
        distinct = F.lit(None)
        if field.name not in not_estimated and not isinstance(field.dataType, T.VariantType):
            # The sketch passes over empty text, so every value gets a first character.
            distinct = F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("="), value.cast("string")), 14))
        return F.struct(
            F.lit(field.name).alias("column_name"),
            F.count(F.lit(1)).alias("rows"),
            F.count_if(value.isNull()).alias("nulls"),
            F.count_if(is_stand_in(field.name, field.dataType)).alias("stand_ins"),
            distinct.cast("double").alias("est_distinct"),
        )

    return df.agg(F.array(*[measured(f) for f in df.schema]).alias("columns")).select(F.inline("columns"))
