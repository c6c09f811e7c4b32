"""Running totals over an ordered sequence without a single-task window."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kilnflow.session import work_root


def running_sum(
    df: DataFrame,
    order_cols: Sequence[str],
    value_col: str,
    out_col: str,
    group_cols: Sequence[str] = (),
    base: Column | int = 0,
) -> DataFrame:
    """Add ``out_col`` = ``base`` + cumulative sum of ``value_col`` in ``order_cols`` order.

    With ``group_cols`` the sum restarts per group; ``base`` may be a column
    of ``df`` that holds each group's starting value.

    The rows are range-partitioned on the sort order, checkpointed with the
    number of their range, and each range is summed on its own.  The ranges
    come from a sample, so a second partitioning could differ; both the sums
    and the offsets therefore read the stored numbers.  The range totals have
    one row per range and group, which Spark broadcasts if they measure small.
    No task ever holds the whole sequence.
    """
    work_root(df.sparkSession)
    gcols = list(group_cols)
    pid = "__rs_pid"
    ranged = df.repartitionByRange(*[F.col(c) for c in gcols + list(order_cols)]).withColumn(
        pid, F.spark_partition_id()
    ).checkpoint()
    within = Window.partitionBy(pid, *gcols).orderBy(*order_cols).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local = ranged.withColumn("__rs_local", F.sum(value_col).over(within))
    totals = ranged.groupBy(pid, *gcols).agg(F.sum(value_col).alias("__rs_part"))
    before = Window.partitionBy(*gcols).orderBy(pid).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("__rs_off", F.coalesce(F.sum("__rs_part").over(before), F.lit(0))).drop(
        "__rs_part"
    )
    cond = [F.col(f"__l.{pid}") == F.col(f"__o.{pid}")] + [
        F.col(f"__l.{c}").eqNullSafe(F.col(f"__o.{c}")) for c in gcols
    ]
    out = local.alias("__l").join(offsets.alias("__o"), cond, "left").select(
        "__l.*", F.col("__o.__rs_off")
    )
    start = base if isinstance(base, Column) else F.lit(base)
    total = (F.coalesce(start, F.lit(0)) + F.col("__rs_off") + F.col("__rs_local")).cast("bigint")
    return out.withColumn(out_col, total).drop(pid, "__rs_local", "__rs_off")
