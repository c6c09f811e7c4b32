"""Fetch paged feeds from recorded answers instead of the network."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ADDRESS = r"^(.*)\?skip=(\d+)&limit=(\d+)$"


def replay_fetch(responses: DataFrame, page_size: int = 100) -> DataFrame:
    """The pages that fetching every feed from its start would bring.

    ``responses`` holds url, http_status and body, one row per url; a url is a
    feed's address and ``?skip=S&limit=L``.  A feed is asked for skip 0,
    ``page_size``, ... up to its first 404, which is kept as the others are, or
    up to the first request without an answer.  Other errors do not end it.
    Returns the layout of the page table and ``url``; page_id differs in every
    row, but only a written result keeps it.

    Where a feed ends is found from its addresses and statuses alone, so the
    bodies never meet in one task, however long a feed is.
    """

    def part(k: int):
        return F.regexp_extract("url", ADDRESS, k)

    pages = (
        responses.where(F.col("url").rlike(ADDRESS))
        .select("url", "http_status", "body", part(1).alias("feed"), part(2).try_cast("int").alias("skip"), part(3).try_cast("int").alias("size"))
        .where((F.col("size") == page_size) & (F.col("skip") % page_size == 0))
    )
    asked = pages.select("feed", "skip", "http_status")
    follows = asked.select("feed", (F.col("skip") + page_size).alias("skip"))
    # An answered request that follows no other starts a stretch; only the one at 0 is reached.
    unanswered = follows.join(asked, ["feed", "skip"], "left_anti").groupBy("feed").agg(F.min("skip").alias("gap"))
    started = asked.where(F.col("skip") == 0).select("feed")
    missing = asked.where(F.col("http_status") == 404).groupBy("feed").agg(F.min("skip").alias("missing"))
    ends = started.join(unanswered, "feed").join(missing, "feed", "left")
    reached = (F.col("skip") < F.col("gap")) & (F.col("missing").isNull() | (F.col("skip") <= F.col("missing")))
    return pages.join(ends, "feed").where(reached).select(
        "url",
        F.monotonically_increasing_id().alias("page_id"),
        F.col("skip").alias("requested_skip"),
        F.col("size").alias("requested_limit"),
        F.current_timestamp().alias("fetched_at"),
        "http_status",
        "body",
    )
