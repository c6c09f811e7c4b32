"""Publish tables and views by name, so that SQL finds them as ``schema.name``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from kilnflow.sinks.tables import current_build, materialize_table


def create_schema(spark: SparkSession, name: str) -> None:
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{name}`")


def publish_view(spark: SparkSession, name: str, query: str) -> None:
    """Create or replace the view ``name``; it is stored in the catalog and runs ``query`` on every use."""
    create_schema(spark, name.split(".")[0])
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")


def publish_files(spark: SparkSession, name: str, schema: T.StructType, path: str) -> None:
    """Let the table ``name`` stand for the Parquet files under ``path``.

    A table that exists is pointed at the new path in one step, so readers see
    either all of the old rows or all of the new ones.  Only a changed schema
    needs the table to be created anew.  No file is removed.
    """
    create_schema(spark, name.split(".")[0])
    if spark.catalog.tableExists(name):
        if [(f.name, f.dataType) for f in spark.table(name).schema] == [(f.name, f.dataType) for f in schema]:
            spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
            spark.catalog.refreshTable(name)
            return
        spark.sql(f"DROP TABLE {name}")
    # Folders below the path separate loads; they are no columns.
    spark.catalog.createTable(name, path, "parquet", schema, recursiveFileLookup="true")


def publish_table(df: DataFrame, name: str, path: str) -> DataFrame:
    """Rebuild the model ``df`` under ``path`` and publish it as ``name``.

    The name moves to the new build when that is complete.  If the rebuild
    fails, it keeps standing for the last complete one.
    """
    stored = materialize_table(df, path)
    publish_files(df.sparkSession, name, stored.schema, current_build(df.sparkSession, path))
    return df.sparkSession.table(name)
