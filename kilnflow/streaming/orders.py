"""Hourly order revenue kept up to date as orders arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from kilnflow.functions.dates import utc_hour_start
from kilnflow.sinks.tables import LoadTable, new_load_id

ORDER_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("unit_price", T.DoubleType()),
    ]
)


def hourly_revenue(orders: DataFrame) -> DataFrame:
    """Orders (ids counted once) and revenue per UTC hour; works on batch and stream input.

    On a stream, the id set and the per-hour totals are state: a repeated id
    is ignored in any later batch and a late order updates its own hour.  No
    watermark is set because nothing may be dropped, so the id state grows
    with the number of distinct orders; run it with the RocksDB state store.
    """
    unique = orders.dropDuplicates(["id"])
    return unique.groupBy(utc_hour_start(F.col("created_at")).alias("window_start")).agg(
        F.count("*").cast("bigint").alias("orders"),
        F.coalesce(F.sum(F.col("quantity") * F.col("unit_price")), F.lit(0.0)).alias("revenue"),
    )


CHANGE_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("orders", T.LongType()),
        T.StructField("revenue", T.DoubleType()),
        T.StructField("batch_id", T.LongType()),
    ]
)


def stream_hourly_revenue(
    spark: SparkSession,
    landing_dir: str,
    result_path: str,
    checkpoint_dir: str,
    files_per_batch: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Start a stream over order files that keeps the hourly totals at ``result_path`` current.

    The stream runs in update mode: each micro-batch emits only the hours
    whose totals changed, and they are appended to a change log (one load
    partition per batch).  ``read_hourly_revenue`` returns the newest value
    of every hour.  A replayed batch appends the same values again, which
    changes nothing for readers.
    """
    table = LoadTable(spark, result_path, CHANGE_SCHEMA)
    table.create_if_absent()

    def publish(batch: DataFrame, batch_id: int) -> None:
        changes = batch.select("window_start", "orders", "revenue", F.lit(batch_id).cast("bigint").alias("batch_id"))
        table.append(changes, f"batch-{batch_id:010d}-{new_load_id()}")

    stream = (
        spark.readStream.schema(ORDER_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing_dir)
    )
    writer = (
        hourly_revenue(stream)
        .writeStream.outputMode("update")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_hourly_revenue(spark: SparkSession, result_path: str) -> DataFrame:
    """The current total of every hour: its newest entry in the change log."""
    changes = LoadTable(spark, result_path, CHANGE_SCHEMA).read()
    latest = F.max_by(F.struct("orders", "revenue"), "batch_id").alias("v")
    return changes.groupBy("window_start").agg(latest).select("window_start", "v.orders", "v.revenue")
