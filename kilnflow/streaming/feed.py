"""Land feed pages as they arrive in a landing folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from kilnflow.sinks.tables import new_load_id

from kilnflow.jobs.vet import land_feed_pages, poll_feeds

PAGE_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("requested_skip", T.IntegerType()),
        T.StructField("requested_limit", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)


def stream_feed_pages(
    spark: SparkSession,
    landing_dir: str,
    raw_path: str,
    quarantine_path: str,
    checkpoint_dir: str,
    pages_per_batch: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Start a stream that lands every Parquet page file dropped into ``landing_dir``.

    Files are taken oldest first, ``pages_per_batch`` files per micro-batch;
    within a batch pages are ordered by fetched_at, then page_id.  Progress
    lives in ``checkpoint_dir``; a restarted stream continues where it stopped.
    """

    def land(batch: DataFrame, batch_id: int) -> None:
        land_feed_pages(spark, batch, raw_path, quarantine_path, load_id=f"batch-{batch_id:010d}-{new_load_id()}")

    stream = (
        spark.readStream.schema(PAGE_SCHEMA)
        .option("maxFilesPerTrigger", pages_per_batch)
        .parquet(landing_dir)
    )
    writer = stream.writeStream.foreachBatch(land).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


ANSWER_SCHEMA = "url string, http_status int, body string"


def stream_feed_polls(
    spark: SparkSession,
    answers_dir: str,
    root: str,
    checkpoint_dir: str,
    files_per_poll: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Start a stream that polls the feeds whenever recorded answers arrive in ``answers_dir``.

    Each micro-batch is one poll.  It sees every answer so far, since a page
    may have waited for an earlier one of its feed, and fetches only pages
    that are not stored under ``root`` (see ``poll_feeds``).
    """

    def poll(batch: DataFrame, batch_id: int) -> None:
        poll_feeds(spark, spark.read.schema(ANSWER_SCHEMA).parquet(answers_dir), root)

    stream = spark.readStream.schema(ANSWER_SCHEMA).option("maxFilesPerTrigger", files_per_poll).parquet(answers_dir)
    writer = stream.writeStream.foreachBatch(poll).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 hour")
    return writer.start()
