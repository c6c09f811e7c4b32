"""Deduplication operators.

All of them aggregate before they shuffle rows, so a key that holds a large
share of the rows is combined map-side instead of landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def order_nulls_last(cols: Sequence[str | Column]) -> list[Column]:
    """Ascending sort keys with NULLs after every value."""
    return [(F.col(c) if isinstance(c, str) else c).asc_nulls_last() for c in cols]


def keep_first(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """Top row per key group under ``order_by`` (ties broken by the order only).

    Spark plans the ``row_number() = 1`` filter as a WindowGroupLimit, which
    trims each group to one row before and after the shuffle.
    """
    w = Window.partitionBy(*keys).orderBy(*order_by)
    rn = "__kf_rn"
    return df.withColumn(rn, F.row_number().over(w)).where(F.col(rn) == 1).drop(rn)


def extract_dimension(df: DataFrame, key: str, attrs: Sequence[str]) -> DataFrame:
    """One row per ``key`` with its attributes.

    Attributes feed the key, so rows of one key agree unless two attribute
    sets collide; then the row first in ascending order of ``attrs`` wins.
    The distinct (key, attributes) rows are found first by a hash aggregate
    that combines map-side, so a key shared by a third of the rows shrinks
    before the shuffle; the ordered ``min`` of a struct, which needs a
    sort-based aggregate, then only sees those few distinct rows.
    """
    best = F.min(F.struct(*[F.col(a) for a in attrs])).alias("__dim")
    return (
        df.where(F.col(key).isNotNull())
        .select(key, *attrs)
        .distinct()
        .groupBy(key)
        .agg(best)
        .select(key, *[F.col(f"__dim.{a}").alias(a) for a in attrs])
    )


def earliest_batch_rows(df: DataFrame, hash_col: str, batch_order: Sequence[str]) -> DataFrame:
    """Rows whose batch is the first batch (by ``batch_order``) holding their hash.

    This is the set a one-batch-at-a-time loader appends to an empty table
    when it skips hashes already stored: a hash's first batch brings all its
    copies, later batches bring none.

    Identical rows are first counted (a partial aggregate, so a row repeated
    across a third of the input shrinks to one row per batch before any
    shuffle).  The first batch per hash is a ``min`` over those counted rows
    and is joined back to them; both sides read the same counted rows, whose
    shuffle Spark reuses, so the input is scanned and parsed once.  Copies are
    restored at the end with ``array_repeat``.  Shuffling that array of equal
    values changes nothing, but Spark moves no filter below it.  A filter on
    one join side would make that side scan and parse the input for itself.
    """
    cols = df.columns
    counted = df.groupBy(*cols).agg(F.count("*").alias("__copies"))
    order = F.struct(*[F.col(c) for c in batch_order])
    # Summing the copies keeps the optimizer from folding this aggregate into
    # the raw rows (a min alone ignores duplicates), so both join sides start
    # from the same counted rows and share their shuffle.
    first = (
        counted.groupBy(hash_col)
        .agg(F.min(order).alias("__first"), F.sum("__copies").alias("__total"))
        .where(F.col("__total") > 0)
        .drop("__total")
    )
    kept = counted.join(first, hash_col).where(F.col("__first") == order)
    copies = F.shuffle(F.array_repeat(F.lit(0), F.col("__copies").cast("int")))
    return kept.select(*cols, F.explode(copies).alias("__c")).drop("__c")
