"""Append-only Parquet tables with one partition per load.

A table is a folder ``<path>/load_id=<id>/part-*.parquet``.  Each load
writes its own partition, so

* an append never rewrites earlier files,
* the rows a load inserted can be read back from its partition alone (the
  load audit needs no second pass over the batch), and
* nothing stored is ever deleted: a retried load writes a new partition and
  the stored hashes or cursor keep it from adding rows twice.
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LOAD_COL = "load_id"
SCHEMA_FOLDER = "_schema.json"


def new_load_id() -> str:
    """A load id that sorts by creation time."""
    return f"{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"


def complete_folders(spark: SparkSession, pattern: str) -> list[str]:
    """The names of the folders that match ``pattern`` and whose write has ended, in ascending order.

    Spark leaves a ``_SUCCESS`` file in a folder once all of its files are in place.
    """
    jvm = spark.sparkContext._jvm
    hpattern = jvm.org.apache.hadoop.fs.Path(f"{pattern}/_SUCCESS")
    fs = hpattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(st.getPath().getParent().getName() for st in fs.globStatus(hpattern) or [])


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop-compatible file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def assert_same_schema(incoming: T.StructType, stored: T.StructType, what: str) -> None:
    """Refuse a load whose columns or types differ from the stored table's."""
    a = [(f.name, f.dataType.simpleString()) for f in incoming.fields]
    b = [(f.name, f.dataType.simpleString()) for f in stored.fields]
    if a != b:
        added = sorted(set(a) - set(b))
        removed = sorted(set(b) - set(a))
        raise ValueError(f"schema of {what} changed: incoming-only {added}, stored-only {removed}")


def _stored_schema(spark: SparkSession, path: str) -> T.StructType | None:
    """The schema of the table at ``path``, or None without a table.

    Each change of a schema adds a file to its folder.  Columns are only
    ever added, so the widest schema is the newest.  The few small files are
    read without a Spark job, since every load of every table starts here.
    """
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/{SCHEMA_FOLDER}/part-*")
    fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    schemas = []
    for status in fs.globStatus(pattern) or []:
        stream = fs.open(status.getPath())
        try:
            text = jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        schemas.append(T.StructType.fromJson(json.loads(text)))
    return max(schemas, key=len, default=None)


def stored_columns_of(spark: SparkSession, path: str) -> list[str]:
    """The columns of the table at ``path``; none without a table."""
    schema = _stored_schema(spark, path)
    return schema.names if schema else []


class LoadTable:
    """An append-only table at ``path`` with a given schema.

    ``partition_cols`` are extra string columns written as folders inside a
    load's partition (e.g. the source file a row came from); they are kept
    out of ``read()`` but available from ``read_load()``.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: T.StructType, partition_cols: tuple[str, ...] = ()
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.partition_cols = tuple(partition_cols)

    def _parts_schema(self) -> list[T.StructField]:
        return [T.StructField(c, T.StringType()) for c in self.partition_cols]

    def _store_schema(self, mode: str) -> None:
        text = self.spark.createDataFrame([(self.schema.json(),)], "v string").coalesce(1)
        text.write.mode(mode).text(f"{self.path}/{SCHEMA_FOLDER}")

    def create_if_absent(self) -> bool:
        """Create the empty table; return True when it was created now."""
        stored = _stored_schema(self.spark, self.path)
        if stored is not None:
            assert_same_schema(self.schema, stored, self.path)
            return False
        self._store_schema("errorifexists")
        return True

    def create_or_grow(self) -> None:
        """Create the empty table, or add the columns that it lacks; they are NULL in earlier rows."""
        stored = _stored_schema(self.spark, self.path)
        if stored is None:
            self._store_schema("errorifexists")
            return
        kept = T.StructType([f for f in self.schema.fields if f.name in stored.names])
        assert_same_schema(kept, T.StructType([stored[n] for n in kept.names]), self.path)
        if len(kept) < len(stored):
            raise ValueError(f"schema of {self.path} lacks stored columns {sorted(set(stored.names) - set(kept.names))}")
        if len(self.schema) > len(stored):
            self._store_schema("append")

    def read(self) -> DataFrame:
        """All stored rows, without the partition columns."""
        return self.read_with_load().drop(LOAD_COL, *self.partition_cols)

    def read_with_load(self) -> DataFrame:
        full = T.StructType(
            list(self.schema.fields) + [T.StructField(LOAD_COL, T.StringType())] + self._parts_schema()
        )
        return (
            self.spark.read.schema(full)
            .option("basePath", self.path)
            .parquet(f"{self.path}/{LOAD_COL}=*")
            if self.load_ids()
            else self.spark.createDataFrame([], full)
        )

    def load_ids(self) -> list[str]:
        """The ids of all loads that have a folder, complete or not."""
        jvm = self.spark.sparkContext._jvm
        pattern = jvm.org.apache.hadoop.fs.Path(f"{self.path}/{LOAD_COL}=*")
        fs = pattern.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return [st.getPath().getName().removeprefix(f"{LOAD_COL}=") for st in fs.globStatus(pattern) or []]

    def complete_loads(self) -> list[str]:
        """The ids of all loads whose rows are stored in full."""
        names = complete_folders(self.spark, f"{self.path}/{LOAD_COL}=*")
        return [name.removeprefix(f"{LOAD_COL}=") for name in names]

    def read_load(self, load_id: str) -> DataFrame:
        """The rows one load inserted, with their partition columns."""
        path = f"{self.path}/{LOAD_COL}={load_id}"
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], T.StructType(list(self.schema.fields) + self._parts_schema()))
        schema = T.StructType(list(self.schema.fields) + self._parts_schema())
        return self.spark.read.schema(schema).option("basePath", path).parquet(path)

    def append(self, df: DataFrame, load_id: str) -> None:
        """Write ``df`` as the new partition of ``load_id`` after checking its schema.

        Nothing stored is ever removed: a load id is written once, and a
        retried load uses a new id (the stored hashes or cursor then keep it
        from adding rows twice).
        """
        data = df.drop(*self.partition_cols)
        assert_same_schema(data.schema, self.schema, self.path)
        writer = df.write.mode("errorifexists")
        if self.partition_cols:
            writer = writer.partitionBy(*self.partition_cols)
        writer.parquet(f"{self.path}/{LOAD_COL}={load_id}")


def materialize_view(df: DataFrame, name: str) -> DataFrame:
    """Publish ``df`` as a session view; the view re-reads its inputs on every use."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


BUILD_COL = "build"


def materialize_table(df: DataFrame, path: str) -> DataFrame:
    """Rebuild a model in full at ``path`` and return the stored rows.

    Each rebuild is written as a new ``build=<id>`` folder and readers take
    the newest complete one, so a rebuild replaces the table's contents at
    its end, a failed one changes nothing, and no earlier build is deleted (a
    retention job may prune them).
    """
    df.write.mode("errorifexists").parquet(f"{path.rstrip('/')}/{BUILD_COL}={new_load_id()}")
    return read_current(df.sparkSession, path)


def read_current(spark: SparkSession, path: str) -> DataFrame:
    """The newest complete build of a table written by ``materialize_table``."""
    return spark.read.parquet(current_build(spark, path))


def current_build(spark: SparkSession, path: str) -> str:
    """The folder of the newest complete build."""
    names = complete_folders(spark, f"{path.rstrip('/')}/{BUILD_COL}=*")
    if not names:
        raise FileNotFoundError(f"no complete build of {path}")
    return f"{path.rstrip('/')}/{names[-1]}"
