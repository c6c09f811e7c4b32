"""Column → Column helpers built from ``pyspark.sql.functions`` only."""

from kilnflow.functions.casts import (
    decode_flag,
    fill_defaults,
    parse_money,
    parse_signed_int,
    parse_utc_timestamp,
    rounded_int,
    strict_bigint,
)
from kilnflow.functions.dates import (
    SENTINEL_DATE,
    compact_date,
    quarter_label,
    utc_date,
    utc_hour_start,
    utc_month,
)
from kilnflow.functions.hashing import key_hash, sha256_hex, surrogate_key

__all__ = [
    "SENTINEL_DATE",
    "compact_date",
    "decode_flag",
    "fill_defaults",
    "key_hash",
    "parse_money",
    "parse_signed_int",
    "parse_utc_timestamp",
    "quarter_label",
    "rounded_int",
    "sha256_hex",
    "strict_bigint",
    "surrogate_key",
    "utc_date",
    "utc_hour_start",
    "utc_month",
]
