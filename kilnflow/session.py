"""Session helpers: reading source tables and finding the shared work folder."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` that lives under ``source_dir``."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def work_root(spark: SparkSession) -> str:
    """The shared folder that jobs write their tables and checkpoints to.

    On a cluster this is ``spark.checkpoint.dir`` (or the checkpoint folder
    already set on the context), which every executor can reach.  When neither
    is set, a local session gets a fresh local folder; on a cluster that would
    be invisible to other machines, so it is an error.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root:
            if not re.fullmatch(r"local(\[.*\])?", sc.master):
                raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
            root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A folder path, unique to this call, under the shared work folder."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def spread_for_parsing(df: DataFrame) -> DataFrame:
    """Spread a scan before CPU-heavy parsing, if the session asks for it.

    A few large Parquet files of raw text can scan as one or two partitions,
    leaving every parse to a handful of tasks.  Setting
    ``spark.kilnflow.parse.partitions`` deals their rows to that many tasks.
    Unset, rows are parsed where the scan puts them and nothing is shuffled.
    """
    partitions = df.sparkSession.conf.get("spark.kilnflow.parse.partitions", None)
    return df.repartition(int(partitions)) if partitions else df
