"""Prepare documents for training: clean, deduplicate, decontaminate, mix and shard them.

``STAGES`` lists the stages in order.  Each function takes (spark, docs,
sf_dir), where ``docs`` is what the previous stage kept and ``sf_dir`` holds
the tables that the stage consults, and returns a DataFrame with the columns
of ``docs``; the last adds each row's place in the shards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kilnflow.llm import queries
from kilnflow.llm.benchmark_search import without_benchmark_passages
from kilnflow.llm.fair_toxicity import without_toxic_documents
from kilnflow.llm.near_duplicates import keep_one_of_each
from kilnflow.llm.shuffled_shards import shuffled_shards
from kilnflow.llm.source_mixing import mixed_sources
from kilnflow.session import new_work_dir, read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject; texts that are NULL or empty stay."""
    return without_toxic_documents(docs, queries.learning_labels(spark, sf_dir), queries.TOXIC)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near-duplicates, the document with the smallest id."""
    return keep_one_of_each(docs)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any passage of the benchmark."""
    return without_benchmark_passages(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in the target mixture of sources; a scarce source repeats its documents."""
    return mixed_sources(docs, queries.mix_levels(), queries.MIX_WEIGHTS).select(*docs.columns)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents in random order, with their shard and slot."""
    return shuffled_shards(docs, queries.SHARDS)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_passages),
    ("source_mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each stage's result is written and read again."""
    work = new_work_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{work}/{name}")
        docs = spark.read.parquet(f"{work}/{name}")
    return docs
