"""Row hashes and surrogate keys (lower-case hex SHA-256)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sha256_hex(c: Column) -> Column:
    """Hex SHA-256 of a string's UTF-8 bytes."""
    return F.sha2(c.cast("string"), 256)


def _sha256_or_null(text: Column) -> Column:
    """SHA-256 of ``text`` that Spark knows to be NULL only where ``text`` is.

    Spark takes any SHA-256 for nullable.  Joins and dimensions would check
    that, and compute the key of every raw row once more to do so.
    """
    return F.coalesce(F.sha2(text, 256), text)


def key_hash(*cols: Column) -> Column:
    """SHA-256 of key fields joined without separator, NULL fields skipped.

    This is the load key of raw text tables: two rows with the same key
    fields are the same row, whatever their other fields hold.
    """
    return _sha256_or_null(F.concat_ws("", *[c.cast("string") for c in cols]))


def surrogate_key(*cols: Column) -> Column:
    """SHA-256 of attributes as text, joined without separator.

    Attributes are expected to be defaulted already (never NULL), so every
    dimension row gets a key.  Doubles render as Spark prints them (2.5, -1.0).
    """
    return _sha256_or_null(F.concat(*[c.cast("string") for c in cols]))
