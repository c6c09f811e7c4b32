"""Ordered top-N, overall and per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(df: DataFrame, n: int, order_by: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows under a total order, numbered 1..n in ``rank_col``.

    ``orderBy().limit()`` plans as TakeOrderedAndProject: every partition
    keeps its own n best rows and only those reach the final merge.
    """
    top = df.orderBy(*order_by).limit(n)
    w = Window.orderBy(*order_by)
    return top.withColumn(rank_col, F.row_number().over(w).cast("int"))


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], n: int, order_by: Sequence[Column], rank_col: str = "rank"
) -> DataFrame:
    """The first ``n`` rows of each group, numbered 1..n.

    The ``row_number() <= n`` filter plans as a WindowGroupLimit on both
    sides of the shuffle, so each group sends at most n rows per partition.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order_by)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).where(F.col(rank_col) <= n)
