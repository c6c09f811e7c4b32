"""The incremental review fact fed by a stream of daily review loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from kilnflow.jobs.lodging import apply_review_loads

REVIEW_SCHEMA = T.StructType(
    [
        T.StructField("listing_id", T.LongType()),
        T.StructField("date", T.TimestampType()),
        T.StructField("reviewer_name", T.StringType()),
        T.StructField("comments", T.StringType()),
        T.StructField("sentiment", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)


def stream_review_loads(
    spark: SparkSession,
    landing_dir: str,
    fact_path: str,
    checkpoint_dir: str,
    files_per_batch: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Start a stream that applies each review load file to the fact at ``fact_path``.

    Loads inside a micro-batch are applied in ``loaded_at`` order, and all
    parts of a load see the cutoff that its first part saw.  The fact is
    therefore the same however a load is split into files and these into
    batches, as long as loads arrive one after the other.  A micro-batch that
    runs again after a restart adds nothing.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        # The query's id stays with its checkpoint, so batch numbers of other checkpoints don't match.
        query = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        apply_review_loads(spark, batch, fact_path, f"{query}-{batch_id:010d}")

    stream = (
        spark.readStream.schema(REVIEW_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing_dir)
    )
    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
