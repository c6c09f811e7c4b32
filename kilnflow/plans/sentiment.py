"""Review sentiment: a text classifier trained on labelled reviews with Spark ML.

Text is lower-cased and split into word tokens and word pairs, hashed into
a fixed-width term vector, weighted by IDF and fed to a multinomial logistic
regression.  Training and scoring run distributed; nothing is collected.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import (
    HashingTF,
    IDF,
    IndexToString,
    NGram,
    RegexTokenizer,
    SQLTransformer,
    StringIndexer,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sentiment_pipeline(text_col: str = "text", features: int = 1 << 18) -> Pipeline:
    tok = RegexTokenizer(inputCol=text_col, outputCol="__tokens", pattern=r"[^\p{L}\p{N}']+", toLowercase=True)
    bigrams = NGram(n=2, inputCol="__tokens", outputCol="__bigrams")
    merge = SQLTransformer(statement="SELECT *, concat(__tokens, __bigrams) AS __terms FROM __THIS__")
    tf = HashingTF(inputCol="__terms", outputCol="__tf", numFeatures=features)
    idf = IDF(inputCol="__tf", outputCol="__features", minDocFreq=2)
    lr = LogisticRegression(
        featuresCol="__features", labelCol="__label", family="multinomial", maxIter=25, regParam=0.01,
        probabilityCol="__prob", predictionCol="__pred",
    )
    return Pipeline(stages=[tok, bigrams, merge, tf, idf, lr])


@dataclass(frozen=True)
class SentimentModel:
    """A fitted text pipeline and the class labels its predictions index."""

    pipeline: PipelineModel
    labels: list[str]


def train_sentiment(labelled: DataFrame, text_col: str, label_col: str) -> SentimentModel:
    """Fit the pipeline on rows with text and a label."""
    data = labelled.select(F.col(text_col).alias("text"), F.col(label_col).alias("label"))
    indexer = StringIndexer(inputCol="label", outputCol="__label", handleInvalid="skip").fit(data)
    return SentimentModel(sentiment_pipeline().fit(indexer.transform(data)), list(indexer.labels))


def predict_sentiment(model: SentimentModel, rows: DataFrame, text_col: str) -> DataFrame:
    """Add ``predicted_sentiment`` and ``confidence`` (probability of the chosen class)."""
    scored = model.pipeline.transform(rows.withColumn("text", F.col(text_col)))
    to_label = IndexToString(inputCol="__pred", outputCol="predicted_sentiment", labels=model.labels)
    out = to_label.transform(scored).withColumn("confidence", F.array_max(vector_to_array(F.col("__prob"))))
    internal = [c for c in out.columns if c.startswith("__")] + ["text"]
    return out.drop(*internal)
