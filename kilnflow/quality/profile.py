"""Profile JSON texts: which fields occur, with which types, and how often."""

from __future__ import annotations

import json
import sys
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The counter below runs in Python workers, which need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

JSON_TYPES = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null", int: "number", float: "number"}


def value_counts(text: str) -> Counter:
    """How often each (path, type) occurs inside one JSON text.

    A path is the keys that lead to a value joined by '.', with '[]' for each
    step into an array; the outermost value has none.
    """
    found = Counter()
    todo = [("", json.loads(text))]
    while todo:
        path, value = todo.pop()
        if path:
            found[path, JSON_TYPES[type(value)]] += 1
        if isinstance(value, dict):
            todo += [(f"{path}.{key}" if path else key, inner) for key, inner in value.items()]
        elif isinstance(value, list):
            todo += [(f"{path}[]", inner) for inner in value]
    return found


def _profile(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        texts, values = Counter(), Counter()
        for text in batch["text"]:
            found = value_counts(text)
            texts.update(found.keys())
            values.update(found)
        rows = [(*key, texts[key], n) for key, n in values.items()]
        yield pd.DataFrame(rows, columns=["path", "json_type", "texts", "occurrences"])


def json_profile(df: DataFrame, text_col: str) -> DataFrame:
    """One row per path and type: path, json_type, texts that hold such a value, occurrences in all.

    Every batch of texts is counted where it lies, so only its distinct paths
    are shuffled.  NULL texts are skipped.
    """
    texts = df.where(F.col(text_col).isNotNull()).select(F.col(text_col).alias("text"))
    counted = texts.mapInPandas(_profile, "path string, json_type string, texts bigint, occurrences bigint")
    return counted.groupBy("path", "json_type").agg(F.sum("texts").alias("texts"), F.sum("occurrences").alias("occurrences"))
