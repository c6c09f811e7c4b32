"""Cursor-based incremental loads: append rows strictly past the stored maximum.

A target grows load by load.  The first load that brings anything is taken
whole; after that a row is appended only when its cursor is non-NULL and
strictly greater than the greatest cursor stored before its load.  Late
rows and rows on the stored maximum are therefore never loaded.

Because each load can only raise the stored maximum to the greatest cursor
among its own eligible rows, the cutoff a load sees is the running maximum
of the earlier loads' greatest cursors.  ``load_cutoffs`` computes that
for any number of loads at once from one small per-load aggregate, so a
backfill of many loads needs no loop over them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kilnflow.sinks.tables import LOAD_COL, LoadTable, assert_same_schema, new_load_id

CUTOFF = "__cutoff"
APPENDED = "__appended"
EMPTY = "__empty"


def load_cutoffs(
    rows: DataFrame, load_col: str, cursor_col: str, eligible: Column, stored_max=None, stored_nonempty: bool = False
) -> DataFrame:
    """The cutoff that each load in ``rows`` sees, and whether it finds the target empty: (load, cutoff, empty).

    The table has one row per load, so its ordered window runs on a few
    thousand rows at most, never on the data.
    """
    per_load = (
        rows.where(eligible)
        .groupBy(load_col)
        .agg(F.max(cursor_col).alias("__m"), F.count("*").alias("__c"))
    )
    before = Window.orderBy(load_col).rowsBetween(Window.unboundedPreceding, -1)
    start_max = F.lit(stored_max).cast(rows.schema[cursor_col].dataType)
    return per_load.select(
        load_col,
        F.greatest(F.max("__m").over(before), start_max).alias(CUTOFF),
        (
            F.lit(not stored_nonempty) & (F.coalesce(F.sum("__c").over(before), F.lit(0)) == 0)
        ).alias(EMPTY),
    )


def mark_appended(rows: DataFrame, cutoffs: DataFrame, load_col: str, cursor_col: str, eligible: Column) -> DataFrame:
    """Every row with its load's cutoff and whether the load appends it."""
    cur = F.col(cursor_col)
    appended = eligible & (
        F.coalesce(F.col(EMPTY), F.lit(False))
        | (cur.isNotNull() & (F.col(CUTOFF).isNull() | (cur > F.col(CUTOFF))))
    )
    return (
        rows.join(cutoffs, load_col, "left")
        .withColumn(APPENDED, F.coalesce(appended, F.lit(False)))
        .drop(EMPTY)
    )


def plan_cursor_loads(rows: DataFrame, load_col: str, cursor_col: str, eligible: Column) -> DataFrame:
    """Mark every row as loading all of ``rows`` into an empty target would.

    ``eligible`` selects the rows a load may append at all (e.g. reviews with
    text).  Adds ``__cutoff`` and ``__appended``.
    """
    return mark_appended(rows, load_cutoffs(rows, load_col, cursor_col, eligible), load_col, cursor_col, eligible)


def target_state(table: LoadTable, cursor_col: str) -> tuple[object, bool]:
    """(greatest stored cursor or None, whether the target holds any row)."""
    row = table.read().agg(F.max(cursor_col).alias("m"), F.count("*").alias("n")).first()
    return row["m"], row["n"] > 0


def append_incremental(
    spark: SparkSession,
    batch: DataFrame,
    table_path: str,
    load_col: str,
    cursor_col: str,
    eligible: Column,
    columns: list[str],
    batch_id: str | None = None,
) -> DataFrame:
    """Apply the loads in ``batch`` (in ``load_col`` order) to the target at ``table_path``.

    Creates the target on the first load and refuses a batch whose columns
    or types differ from it.  Returns the rows appended.

    A ledger next to the table (``<table_path>_loads``) keeps the cutoff that
    each load saw when it began.  Without ``batch_id`` every load comes whole,
    and loads that the ledger knows are left out, so applying a batch again
    adds nothing.  With ``batch_id`` a load may come in parts: all of them see
    the load's first cutoff, and the target becomes the same as from one batch,
    provided that no later load begins before the last part.  A batch whose id
    was applied before adds nothing.

    The ledger is written first and counts only for batches that are stored
    in full, so a job that fails at any point can simply be run again.
    """
    projected_schema = batch.select(*columns).schema
    table = LoadTable(spark, table_path, T.StructType([f for f in projected_schema.fields]))
    table.create_if_absent()
    assert_same_schema(projected_schema, table.schema, table_path)
    complete = table.complete_loads()
    load_id = new_load_id()
    if batch_id is not None:
        applied = [name for name in complete if name.startswith(f"{batch_id}.")]
        if applied:
            return table.read_load(applied[0])
        load_id = f"{batch_id}.{load_id}"
    fields = [batch.schema[load_col], T.StructField(CUTOFF, batch.schema[cursor_col].dataType)]
    fields.append(T.StructField(EMPTY, T.BooleanType()))
    ledger = LoadTable(spark, f"{table.path}_loads", T.StructType([T.StructField(f.name, f.dataType) for f in fields]))
    ledger.create_if_absent()
    begun = ledger.read_with_load().where(F.col(LOAD_COL).isin(complete)).drop(LOAD_COL)
    if batch_id is None:
        batch = batch.join(begun, load_col, "left_anti")
    seen = load_cutoffs(batch, load_col, cursor_col, eligible, *target_state(table, cursor_col))
    ledger.append(seen.join(begun, load_col, "left_anti"), load_id)
    cutoffs = ledger.read_load(load_id).unionByName(begun)
    new = mark_appended(batch, cutoffs, load_col, cursor_col, eligible).where(F.col(APPENDED)).select(*columns)
    table.append(new, load_id)
    return table.read_load(load_id)
