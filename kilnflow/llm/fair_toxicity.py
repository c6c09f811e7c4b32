"""A toxicity classifier that is penalised when swapping identity terms changes its score."""

from __future__ import annotations

import itertools
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kilnflow.llm.words import alphanumeric_words, utf8
from kilnflow.session import new_work_dir

#: Groups of people named by interchangeable words: a sentence stays as toxic when one replaces another.
IDENTITY_TERMS = (
    ("men", "women"),
    ("boys", "girls"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("black", "white", "asian", "latino", "arab"),
    ("gay", "straight", "lesbian", "bisexual", "transgender"),
    ("immigrants", "citizens", "refugees"),
    ("disabled", "deaf", "blind"),
    ("old", "young"),
)

#: How many first letters of a word are features of their own.
BEGINNINGS = (3, 4)


@dataclass(frozen=True)
class ToxicityModel:
    """Log-odds of toxicity: ``bias`` plus the weight of every distinct word and word beginning of a text that has one.

    ``whole`` are the words whose beginnings do not count.
    """

    bias: float
    weights: dict[bytes, float]
    whole: frozenset[bytes] = frozenset()

    def score(self, text: bytes) -> float:
        """The probability that a text is toxic."""
        odds = self.bias + sum(self.weights[w] for w in sorted(self.weights.keys() & _features(text, self.whole)))
        return float(1 / (1 + np.exp(-odds)))


def _features(text: bytes, whole: frozenset[bytes]) -> set[bytes]:
    """The distinct words of a text, and the first three and four letters of longer ones, marked with ``*``."""
    words = set(alphanumeric_words(text))
    found = set(words)
    for word in words - whole:
        if word.isascii():
            found.update(word[:k] + b"*" for k in BEGINNINGS if len(word) > k)
        else:
            characters = word.decode(errors="replace")
            found.update(characters[:k].encode() + b"*" for k in BEGINNINGS if len(characters) > k)
    return found


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    fairness: float = 10.0,
    sparsity: float = 0.06,
    max_labelled: int = 20_000,
    max_words: int = 2_000,
) -> ToxicityModel:
    """Fit the classifier on at most ``max_labelled`` labelled documents, chosen by a hash of their id.

    The features are the presence of the ``max_words`` words and word beginnings
    whose association with the label is strongest (chi-squared) and of the
    identity terms.  Beginnings recognise inflected and compound words that are
    too rare to be learnt one by one; identity terms have none, so that
    swapping them changes nothing else.  Every labelled text with an identity term is paired with copies
    in which another term of the group takes its place, and the squared
    change of log-odds costs ``fairness`` times its mean.  ``sparsity``, divided
    by the root of the number of documents learnt from, drives weights of
    uninformative words to exactly zero, so that long texts gather no noise.

    A document without text has no words; labels that are NULL are skipped,
    and of several labels for an id the highest counts.  Without labelled
    documents every text scores 0.
    """
    spark = docs.sparkSession
    chosen = (
        labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
        .groupBy(F.col(id_col).alias("id"))
        .agg(F.max(F.col(label_col).cast("int")).alias("label"))
        .orderBy(F.xxhash64("id"), "id")
        .limit(max_labelled)
    )
    terms = {t for group in identity_terms for t in group}
    whole = frozenset(t.encode() for t in terms)
    path = new_work_dir(spark, "labelled")
    texts = docs.select(F.col(id_col).alias("id"), utf8(text_col).alias("text"))
    # At most max_labelled rows of two numbers, so the broadcast is bounded.
    texts.join(F.broadcast(chosen), "id").select("label", _distinct_features(F.col("text"), whole).alias("words")).write.parquet(path)
    labelled = spark.read.parquet(path)
    n, positive = labelled.agg(F.count("*"), F.sum("label")).first()
    if not n:
        return ToxicityModel(-np.inf, {})

    seen, toxic = F.col("seen"), F.col("toxic")
    surprise = seen * positive / n
    spread = F.greatest(surprise * (1 - F.lit(positive / n)) * (1 - seen / (n + 1)), F.lit(1e-9))
    ranked = (
        labelled.select("label", F.explode("words").alias("word"))
        .groupBy("word")
        .agg(F.count("*").alias("seen"), F.sum("label").alias("toxic"))
        .where((seen >= 5) | F.col("word").isin(*terms))
        .orderBy(F.col("word").isin(*terms).desc(), ((toxic - surprise) ** 2 / spread).desc(), "word")
        .limit(max_words + len(terms))
    )
    vocabulary = [r.word for r in ranked.select("word").collect()]
    known = F.array(*map(F.lit, vocabulary)) if vocabulary else F.array().cast("array<string>")
    rows = labelled.select("label", F.array_intersect("words", known).alias("words")).toPandas()
    weights, bias = _fit(rows, vocabulary, identity_terms, fairness, sparsity / n**0.5)
    return ToxicityModel(bias, {w.encode(): float(x) for w, x in zip(vocabulary, weights, strict=True) if x}, whole)


def _distinct_features(text: Column, whole: frozenset[bytes]) -> Column:
    @F.pandas_udf("array<string>")
    def split(column: pd.Series) -> pd.Series:
        return column.map(lambda t: [w.decode(errors="replace") for w in sorted(_features(t, whole))])

    return split(text)


def _fit(rows, vocabulary, identity_terms, fairness, sparsity, steps=600):
    """Accelerated proximal gradient on log loss, squared counterfactual changes and absolute weights."""
    number = {w: k for k, w in enumerate(vocabulary)}
    y, n, m = rows["label"].to_numpy(float), len(rows), len(vocabulary)
    sizes = rows["words"].map(len).to_numpy()
    row = np.repeat(np.arange(n), sizes)
    col = np.array([number[w] for own in rows["words"] for w in own], np.int64)

    swaps = {}
    for own in rows["words"]:
        for group in identity_terms:
            for a, b in itertools.permutations(group, 2):
                if a in own and b not in own and b in number:
                    swaps[number[a], number[b]] = swaps.get((number[a], number[b]), 0) + 1
    one, other = (np.array([pair[k] for pair in swaps], np.int64) for k in (0, 1))
    cost = fairness * np.array(list(swaps.values()), float) / max(1, sum(swaps.values()))

    def scores(w):
        return np.bincount(row, w[col], n) + w[m]

    def gradient(w):
        error = (1 / (1 + np.exp(-scores(w))) - y) / n
        change = 2 * cost * (w[one] - w[other])
        out = np.append(np.bincount(col, error[row], m), error.sum())
        return out + np.bincount(one, change, m + 1) - np.bincount(other, change, m + 1)

    v = np.ones(m + 1)
    for _ in range(30):  # the largest curvature, by power iteration
        v /= np.linalg.norm(v)
        s = scores(v) / n
        v = np.append(np.bincount(col, s[row], m), s.sum())
    largest = np.linalg.norm(v) / 4 + 4 * np.bincount(np.append(one, other), np.append(cost, cost), 1).max()
    w = z = np.zeros(m + 1)
    momentum = 1.0
    for _ in range(steps):
        new = z - gradient(z) / largest
        new[:m] = np.sign(new[:m]) * np.maximum(np.abs(new[:m]) - sparsity / largest, 0)
        further = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        z, w, momentum = new + (momentum - 1) / further * (new - w), new, further
    return w[:m], float(w[m])


def toxicity_score(model: ToxicityModel, text: str | Column = "text") -> Column:
    """The probability that each whole text is toxic; NULL scores like an empty text."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(model.score).astype(float)

    return score(utf8(text))


def without_toxic_documents(docs: DataFrame, labels: DataFrame, threshold: float = 0.3, **how) -> DataFrame:
    """The documents that score below ``threshold``, with their own columns; ``how`` goes to :func:`fit_toxicity`."""
    model = fit_toxicity(docs, labels, **how)
    return docs.where(toxicity_score(model, how.get("text_col", "text")) < threshold)
