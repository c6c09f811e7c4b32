"""Exact medians without gathering a group's values into one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilnflow.operators.running import running_sum


def exact_median(df: DataFrame, group_cols: Sequence[str], value_col: str, out_col: str = "median") -> DataFrame:
    """Per group: the middle value of the non-NULL values, or the mean of the two middle ones.

    Values are first counted per (group, value), a partial aggregate that
    shrinks a hot group to its distinct values.  Cumulative counts in value
    order come from ``running_sum`` (range-partitioned), and the one or two
    middle ranks are looked up from them.  A group with no value gets no row.
    """
    g = list(group_cols)
    counts = df.where(F.col(value_col).isNotNull()).groupBy(*g, value_col).agg(F.count("*").alias("__c"))
    cum = running_sum(counts, [value_col], "__c", "__cum", group_cols=g)
    sizes = counts.groupBy(*g).agg(F.sum("__c").alias("__n"))
    cum = cum.alias("c")
    sizes = sizes.alias("s")
    on = [F.col(f"c.{k}").eqNullSafe(F.col(f"s.{k}")) for k in g]
    if not g:
        raise ValueError("exact_median needs at least one group column")
    joined = cum.join(sizes, on)
    lo = F.floor((F.col("__n") + 1) / 2)
    hi = F.floor(F.col("__n") / 2) + 1
    start = F.col("__cum") - F.col("__c")
    hit_lo = (start < lo) & (lo <= F.col("__cum"))
    hit_hi = (start < hi) & (hi <= F.col("__cum"))
    v = F.col(f"c.{value_col}")
    picked = joined.select(
        *[F.col(f"c.{k}").alias(k) for k in g],
        F.when(hit_lo, v).alias("__lo"),
        F.when(hit_hi, v).alias("__hi"),
    ).where(F.col("__lo").isNotNull() | F.col("__hi").isNotNull())
    return picked.groupBy(*g).agg(((F.max("__lo") + F.max("__hi")) / 2).cast("double").alias(out_col))
