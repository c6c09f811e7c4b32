"""Splitting texts into words and hashing word runs, shared by the text operators.

Texts are handled as UTF-8 bytes.  ASCII bytes never occur inside a longer
character, so lower-casing A-Z and splitting on ASCII separators give the
same words as on characters, at a fraction of the cost.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Lower-cases A-Z and turns every ASCII byte but digits and letters into a space.
ALPHANUMERIC = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)


def utf8(text: str | Column) -> Column:
    """A text column as UTF-8 bytes; NULL becomes empty."""
    return F.coalesce((F.col(text) if isinstance(text, str) else text).cast("binary"), F.lit(b""))


def lower_words(text: bytes) -> list[bytes]:
    """Words between ASCII white space, with A-Z in lower case."""
    return text.lower().split()


def alphanumeric_words(text: bytes) -> list[bytes]:
    """Runs of digits, letters and non-ASCII characters, with A-Z in lower case."""
    return text.translate(ALPHANUMERIC).split()


def word_hashes(words: Sequence[bytes]) -> np.ndarray:
    """One 64-bit hash per word, the same in every process."""
    if not len(words):
        return np.zeros(0, np.uint64)
    column = np.empty(len(words), object)
    column[:] = words
    return pd.util.hash_array(column)


def mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """One hash for each run of ``length`` consecutive word hashes."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = hashes[:n].copy()
    for k in range(1, length):
        total = mixed(total) + hashes[k : k + n]
    return mixed(total)


def shingles(hashes: np.ndarray, length: int) -> np.ndarray:
    """Sorted distinct shingles of a text; a text with fewer words is one shingle, one without words none."""
    return np.unique(run_hashes(hashes, min(length, len(hashes)))) if len(hashes) else hashes


def in_slices(frames: Iterable[pd.DataFrame], text_col: str, max_bytes: int) -> Iterator[pd.DataFrame]:
    """Cut incoming batches so that the texts of each slice fill about ``max_bytes``; a longer text stands alone."""
    for frame in frames:
        ends = frame[text_col].map(len).cumsum().to_numpy()
        begin = 0
        while begin < len(frame):
            before = ends[begin - 1] if begin else 0
            end = max(begin + 1, int(np.searchsorted(ends, before + max_bytes, "right")))
            yield frame.iloc[begin:end]
            begin = end
