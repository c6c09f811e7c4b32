"""The text operators applied to whole tables: each query takes (spark, source_dir) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kilnflow.llm.benchmark_search import benchmark_passages
from kilnflow.llm.collocations import collocations
from kilnflow.llm.fair_toxicity import fit_toxicity, toxicity_score
from kilnflow.llm.hidden_markov import hidden_markov_scores
from kilnflow.llm.license_match import license_matches
from kilnflow.llm.near_duplicates import near_duplicate_classes
from kilnflow.llm.perspectives import rotated_perspectives
from kilnflow.llm.repetition import repeats_too_much, repetition_measures
from kilnflow.llm.shuffled_shards import shuffled_shards
from kilnflow.llm.source_mixing import mixed_sources
from kilnflow.llm.token_files import read_token_files, write_token_files
from kilnflow.session import new_work_dir, read_table

#: Documents scoring this much or more count as toxic.
TOXIC = 0.3
SHARDS = 40

#: The first sources are curated; the rest comes from the open web.
CURATED = ("src1", "src2", "src3", "src4", "src5")
#: Curated text counts half as much as web text, and English as much as three other languages.
MIX_WEIGHTS = {("web",): 2.0, ("web", "en"): 3.0, ("curated", "en"): 3.0}


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """The near-duplicate class of every document on four-word shingles; one document of each class is kept."""
    classes = near_duplicate_classes(read_table(spark, source_dir, "documents"), shingle_words=4)
    return classes.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: its words under benchmark passages and a digest of the items that these come from."""
    found = benchmark_passages(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))
    n_hit = F.aggregate("found.spans", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["begin"])
    return found.select(
        "doc_id",
        "found.n_words",
        n_hit.alias("n_hit"),
        F.size("found.items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
        (F.size("found.spans") > 0).alias("contaminated"),
    )


def repetition_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Length and repetition measures of every document, and whether it passes the quality rules."""
    measured = repetition_measures(read_table(spark, source_dir, "documents"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return measured.select(
        "doc_id",
        "repetition.*",
        repeats_too_much().alias("repeats"),
    ).select("*", failed.alias("base_failed"), (~failed & ~F.col("repeats")).alias("kept"))


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """The toxicity score of every document; a quarter of the labels is held out from learning."""
    model = fit_toxicity(read_table(spark, source_dir, "documents"), learning_labels(spark, source_dir))
    scored = read_table(spark, source_dir, "documents").select(
        "doc_id", (_fold("doc_id", 4) == 2).alias("held_out"), toxicity_score(model).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= TOXIC).cast("int"))


def learning_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """The labels that the toxicity model may learn from."""
    return read_table(spark, source_dir, "labels").where(_fold("doc_id", 4) != 2)


def _fold(id_col: str, folds: int):
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def document_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every passage of a document that matches a licence template, with its similarity and word range."""
    matched = license_matches(read_table(spark, source_dir, "documents"))
    return matched.select("doc_id", F.inline("licenses"))


def chat_perspectives(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every conversation as training text, once for each participant as the assistant."""
    return rotated_perspectives(read_table(spark, source_dir, "conversations"))


def mix_levels() -> dict[str, Column]:
    """The source tree: domain, language, source."""
    domain = F.when(F.col("source").isin(*CURATED), "curated").otherwise("web")
    return {"domain": domain, "language": F.col("lang"), "source": F.col("source")}


def source_mixture(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which documents the training mixture takes, in which epochs, with their place in the source tree."""
    docs = read_table(spark, source_dir, "documents")
    return mixed_sources(docs, mix_levels(), MIX_WEIGHTS).select("doc_id", "epoch", "mix.*", "n_chars")


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents in random order over shards whose row counts differ by one at most."""
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    return shuffled_shards(read_table(spark, source_dir, "documents"), SHARDS).select(
        "doc_id",
        (F.octet_length(text) + 16).cast("bigint").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def hidden_markov_likelihoods(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log10 probability of every document by a hidden Markov model; a seventh of them is held out from training."""
    held_out = _fold("doc_id", 7) == 2
    scores = hidden_markov_scores(read_table(spark, source_dir, "documents"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def document_tokens(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the token ids of all documents to compressed files and list each document as read from them.

    ``tokenizer_dir`` defaults to the environment variable TOKENIZER_DIR.
    """
    path = new_work_dir(spark, "tokens")
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_token_files(read_table(spark, source_dir, "documents"), path, tokenizer, end_id=1)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_collocations(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return collocations(read_table(spark, source_dir, "documents"))
