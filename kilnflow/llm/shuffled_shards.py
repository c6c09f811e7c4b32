"""A uniform random order for data larger than memory, dealt to shards: a two-pass external shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kilnflow.session import new_work_dir


def shuffled_shards(
    df: DataFrame,
    shards: int,
    seed: int = 0,
    bucket_rows: int = 4_096,
    bucket_bytes: int = 16_000_000,
) -> DataFrame:
    """The rows of ``df`` with a random ``shard`` (0 to ``shards`` - 1) and ``slot`` in it, without gaps.

    The first pass scatters the rows into buckets by a seeded hash, so many
    that a bucket holds about ``bucket_rows`` rows and ``bucket_bytes`` of text
    at most.  The second shuffles each bucket in memory (Fisher-Yates) and
    writes it.  The buckets laid end to end are then dealt to the shards in
    turn, so shards differ by one row at most.

    Rows that repeat exactly are counted first and their copies scattered
    apart.  The shuffled buckets are written by the task that shuffles them,
    before anything reads them: a task that is repeated after the loss of an
    executor replaces its whole output.  Values of any column may be NULL; an
    empty table gives an empty result.  Columns named ``shard`` or ``slot`` are
    replaced.  Columns must have types that Spark can group by.
    """
    df = df.drop("shard", "slot")
    bulk = [F.coalesce(F.octet_length(c), F.lit(0)) for c, kind in df.dtypes if kind in ("string", "binary")]
    rows, size = df.agg(F.count("*"), F.sum(sum(bulk, F.lit(16)))).first()
    buckets = max(1, -(-rows // bucket_rows), -(-(size or 0) // bucket_bytes))

    copies = df.groupBy(*df.columns).agg(F.count("*").alias("__copies"))
    row = F.struct(*df.columns)
    scattered = copies.select(row.alias("row"), F.explode(F.sequence(F.lit(1), F.col("__copies"))).alias("copy"))
    bucket = F.pmod(F.xxhash64(F.lit(seed), "copy", "row"), F.lit(buckets))
    gathered = (
        scattered.select(bucket.alias("bucket"), F.struct(F.xxhash64("copy", "row").alias("spot"), "copy", "row").alias("entry"))
        .groupBy("bucket")
        .agg(F.array_sort(F.collect_list("entry")).alias("entries"))
        .sortWithinPartitions("bucket")
    )
    path = new_work_dir(df.sparkSession, "shuffled")
    gathered.select("bucket", F.posexplode(F.shuffle("entries", seed)).alias("place", "entry")).select(
        "bucket", "place", "entry.row"
    ).write.parquet(path, compression="zstd")
    written = df.sparkSession.read.parquet(path)

    # One row per bucket, so the running total is over a tiny table.
    sizes = written.groupBy("bucket").agg(F.count("*").alias("size"))
    before = F.coalesce(F.sum("size").over(Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = sizes.select("bucket", before.alias("start"))
    position = F.col("start") + F.col("place")
    # One small row per bucket is broadcast, so the texts are not moved a third time.
    return written.join(F.broadcast(starts), "bucket").select(
        "row.*",
        F.pmod(position, F.lit(shards)).cast("int").alias("shard"),
        F.floor(position / shards).cast("bigint").alias("slot"),
    )


def write_shards(sharded: DataFrame, path: str, files: int) -> None:
    """Write shards as folders ``shard=N`` of about ``files`` files in all, whose rows are in slot order."""
    ordered = sharded.repartitionByRange(files, "shard", "slot").sortWithinPartitions("shard", "slot")
    ordered.write.partitionBy("shard").parquet(path)
