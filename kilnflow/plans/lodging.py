"""Lodging hosts, listings and reviews: staging, cleansing and the listing-host join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilnflow.functions.casts import decode_flag, parse_money, parse_signed_int, parse_utc_timestamp

ANONYMOUS = "Anonymous"


def stg_hosts(hosts: DataFrame) -> DataFrame:
    """Renamed host columns with the superhost flag decoded ('t'/'f' only)."""
    return hosts.select(
        F.col("id").alias("host_id"),
        F.col("name").alias("host_name"),
        "created_at",
        "updated_at",
        decode_flag(F.col("is_superhost")).alias("is_superhost"),
    )


def stg_listings(listings: DataFrame) -> DataFrame:
    """Renamed listing columns, every one as text."""
    cols = [
        ("id", "listing_id"), ("listing_url", "listing_url"), ("name", "listing_name"),
        ("room_type", "room_type"), ("minimum_nights", "minimum_nights"), ("host_id", "host_id"),
        ("price", "price"), ("created_at", "created_at"), ("updated_at", "updated_at"),
    ]
    return listings.select(*[F.col(src).cast("string").alias(dst) for src, dst in cols])


def stg_reviews(reviews: DataFrame) -> DataFrame:
    """Renamed review columns; the load time is not carried."""
    return reviews.select(
        "listing_id",
        F.col("date").alias("review_date"),
        "reviewer_name",
        F.col("comments").alias("review_text"),
        F.col("sentiment").alias("review_sentiment"),
    )


def hosts_cleansed(stg: DataFrame) -> DataFrame:
    """Hosts with a NULL name shown as 'Anonymous'."""
    return stg.select(
        "host_id",
        F.coalesce("host_name", F.lit(ANONYMOUS)).alias("host_name"),
        "is_superhost",
        "created_at",
        "updated_at",
    )


def listings_cleansed(stg: DataFrame) -> DataFrame:
    """Typed listings: bigint id, nights (0 → 1), numeric price, UTC timestamps."""
    nights = parse_signed_int(F.col("minimum_nights"))
    return stg.select(
        F.col("listing_id").try_cast("bigint").alias("listing_id"),
        "listing_name",
        "listing_url",
        "room_type",
        F.when(nights == 0, F.lit(1)).otherwise(nights).alias("minimum_nights"),
        "host_id",
        parse_money(F.col("price")).alias("price"),
        parse_utc_timestamp(F.col("created_at")).alias("created_at"),
        parse_utc_timestamp(F.col("updated_at")).alias("updated_at"),
    )


def host_key(host_id_text):
    """The listing's host id text read as an integer; junk or NULL → NULL."""
    t = F.trim(host_id_text)
    return F.when(t.rlike(r"^[+-]?\d+$"), t).try_cast("bigint")


def listings_with_hosts(listings: DataFrame, hosts: DataFrame) -> DataFrame:
    """Listings left-joined to hosts on the integer host id.

    A listing without a host keeps NULL host fields; a host exported twice
    gives two rows.  ``updated_at`` is the later of the two, ignoring NULL.
    Hosts with many listings make the join key skewed; adaptive execution
    splits such a partition, or broadcasts the host side when it measures
    small at run time.
    """
    lst = listings.withColumn("__hk", host_key(F.col("host_id"))).alias("l")
    hst = hosts.alias("h")
    joined = lst.join(hst, F.col("l.__hk") == F.col("h.host_id"), "left")
    return joined.select(
        F.col("l.listing_id"),
        F.col("l.listing_name"),
        F.col("l.room_type"),
        F.col("l.minimum_nights"),
        F.col("l.price"),
        F.col("l.host_id"),
        F.col("h.host_name"),
        F.col("h.is_superhost").alias("host_is_superhost"),
        F.col("l.created_at"),
        F.greatest(F.col("l.updated_at"), F.col("h.updated_at")).alias("updated_at"),
    )
