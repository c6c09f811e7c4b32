"""Publishing by name: every relation equals its model, builds are committed, reruns add nothing."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from kilnflow.jobs import human, lodging, retail, vet, warehouse
from kilnflow.session import new_work_dir, read_table
from kilnflow.sinks.catalog import publish_table
from kilnflow.sinks.tables import read_current
from tests.sqlcheck import data_dir

JOBS = {name: fn for jobs in (human, lodging, retail, vet) for name, fn in vars(jobs).items() if callable(fn)}


def rows(df):
    return sorted(map(str, df.collect()))


def test_published_relations_equal_their_models(spark):
    src, root = data_dir("sf0.001"), new_work_dir(spark, "test_warehouse")
    published = warehouse.publish(spark, src, root)
    assert len(set(published)) == 31
    assert sum(kind == "view" for _, kind in published) == 15
    for full_name, kind in published:
        schema, name = full_name.split(".")
        expect = read_table(spark, src, name) if schema == "bronze" else JOBS[name](spark, src)
        got = spark.sql(f"SELECT * FROM {full_name}")
        assert [(f.name, f.dataType) for f in got.schema] == [(f.name, f.dataType) for f in expect.schema], name
        assert rows(got) == rows(expect), name
        assert (spark.catalog.getTable(full_name).tableType == "VIEW") == (kind == "view")
    sizes = rows(warehouse.relation_sizes(spark, published))
    assert warehouse.publish(spark, src, root) == published
    assert rows(warehouse.relation_sizes(spark, published)) == sizes


def test_failed_rebuild_leaves_the_last_complete_one(spark):
    path = f"{new_work_dir(spark, 'test_builds')}/model"
    name = "test_builds.model"
    publish_table(spark.range(5), name, path)
    broken = spark.range(9).select(F.when(F.col("id") < 8, F.col("id")).otherwise(F.raise_error(F.lit("made up"))).cast("bigint").alias("id"))
    with pytest.raises(Exception, match="made up"):
        publish_table(broken, name, path)
    assert spark.table(name).count() == read_current(spark, path).count() == 5
    publish_table(spark.range(7), name, path)
    assert spark.table(name).count() == read_current(spark, path).count() == 7
    publish_table(spark.range(3).withColumn("more", F.lit("x")), name, path)
    assert spark.table(name).columns == ["id", "more"]


def test_load_in_parts_equals_whole_load(spark):
    def day(n):
        return dt.datetime(2024, 1, n, tzinfo=dt.timezone.utc)

    # Made-up reviews for the test: (review day, name, load day).
    reviews = [(4, "a", 6), (5, "b", 6), (3, "c", 6), (3, "c", 6), (5, "late", 7), (9, "d", 7), (6, "e", 7), (8, "late", 10)]
    df = spark.createDataFrame(
        [(1, day(d), name, "text", None, day(load)) for d, name, load in reviews],
        "listing_id bigint, date timestamp, reviewer_name string, comments string, sentiment string, loaded_at timestamp",
    )
    root = new_work_dir(spark, "test_parts")
    lodging.apply_review_loads(spark, df, f"{root}/whole")
    for number, names in enumerate((["b"], ["a", "c", "d"], ["e"], ["late"])):
        part = df.where(F.col("reviewer_name").isin(names))
        for _ in range(2):  # a batch that runs again adds nothing
            lodging.apply_review_loads(spark, part, f"{root}/parts", f"stream-{number}")
    stored = [rows(spark.read.parquet(f"{root}/{t}").select("reviewer_name")) for t in ("whole", "parts")]
    assert stored[0] == stored[1] and len(stored[0]) == 6
