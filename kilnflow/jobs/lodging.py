"""Lodging jobs: staging and cleansed models, the incremental review fact, reports.

Each model function takes ``(spark, source_dir)``; ``source_dir`` holds
``lodging_hosts.parquet``, ``lodging_listings.parquet`` and
``lodging_reviews.parquet``.  SQL constants next to a model state the same
result over those three tables; the tests compare the two.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kilnflow.functions.casts import decode_flag
from kilnflow.functions.dates import utc_month
from kilnflow.operators.median import exact_median
from kilnflow.operators.topk import top_n
from kilnflow.plans import lodging as m
from kilnflow.quality.checks import CheckSpec, check_freshness, quality_report
from kilnflow.session import new_work_dir, read_table
from kilnflow.sinks.incremental import APPENDED, CUTOFF, append_incremental, plan_cursor_loads
from kilnflow.sinks.tables import LoadTable, materialize_table, materialize_view, new_load_id

# Fixed as-of time of the freshness report.
AS_OF = dt.datetime(2024, 7, 15, tzinfo=dt.timezone.utc)

FACT_COLUMNS = ["listing_id", "review_date", "reviewer_name", "review_text", "review_sentiment"]


def _hosts(spark, d):
    return read_table(spark, d, "lodging_hosts")


def _listings(spark, d):
    return read_table(spark, d, "lodging_listings")


def _reviews(spark, d):
    return read_table(spark, d, "lodging_reviews")


def lodging_stg_hosts(spark: SparkSession, source_dir: str) -> DataFrame:
    return m.stg_hosts(_hosts(spark, source_dir))


def lodging_stg_listings(spark: SparkSession, source_dir: str) -> DataFrame:
    return m.stg_listings(_listings(spark, source_dir))


def lodging_stg_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    return m.stg_reviews(_reviews(spark, source_dir))


def lodging_hosts_cleansed(spark: SparkSession, source_dir: str) -> DataFrame:
    return m.hosts_cleansed(lodging_stg_hosts(spark, source_dir))


def lodging_listings_cleansed(spark: SparkSession, source_dir: str) -> DataFrame:
    return m.listings_cleansed(lodging_stg_listings(spark, source_dir))


def lodging_listings_with_hosts(spark: SparkSession, source_dir: str) -> DataFrame:
    return m.listings_with_hosts(
        lodging_listings_cleansed(spark, source_dir), lodging_hosts_cleansed(spark, source_dir)
    )


LISTINGS_WITH_HOSTS_SQL = """
WITH l AS (
  SELECT id AS listing_id, name AS listing_name, room_type,
         CASE WHEN regexp_full_match(trim(minimum_nights), '[+-]?[0-9]+')
              THEN CASE WHEN TRY_CAST(trim(minimum_nights) AS INTEGER) = 0 THEN 1
                        ELSE TRY_CAST(trim(minimum_nights) AS INTEGER) END END AS minimum_nights,
         CASE WHEN regexp_full_match(trim(replace(replace(price, '$', ''), ',', '')),
                                     '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(trim(replace(replace(price, '$', ''), ',', '')) AS DOUBLE) END AS price,
         CAST(host_id AS VARCHAR) AS host_id,
         CASE WHEN regexp_full_match(trim(created_at), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]{1,6})?')
                OR regexp_full_match(trim(created_at), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]{1,6})?Z')
              THEN TRY_CAST(replace(replace(trim(created_at), 'T', ' '), 'Z', '') || '+00' AS TIMESTAMPTZ) END AS created_at,
         CASE WHEN regexp_full_match(trim(updated_at), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]{1,6})?')
                OR regexp_full_match(trim(updated_at), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]{1,6})?Z')
              THEN TRY_CAST(replace(replace(trim(updated_at), 'T', ' '), 'Z', '') || '+00' AS TIMESTAMPTZ) END AS updated_at
  FROM lodging_listings
), h AS (
  SELECT id AS host_id, coalesce(name, 'Anonymous') AS host_name,
         CASE WHEN is_superhost = 't' THEN TRUE WHEN is_superhost = 'f' THEN FALSE END AS is_superhost,
         updated_at
  FROM lodging_hosts
)
SELECT l.listing_id, l.listing_name, l.room_type, l.minimum_nights, l.price, l.host_id,
       h.host_name, h.is_superhost AS host_is_superhost, l.created_at,
       greatest(l.updated_at, h.updated_at) AS updated_at
FROM l LEFT JOIN h
  ON h.host_id = CASE WHEN regexp_full_match(trim(l.host_id), '[+-]?[0-9]+') THEN TRY_CAST(trim(l.host_id) AS BIGINT) END
"""


def lodging_host_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every version of each host with the period in which it was valid.

    A version is a distinct update time of a host; of differing rows with one
    time, the greatest name, then the greatest flag text counts.  A missing
    time comes before all others.
    """
    versions = (
        _hosts(spark, source_dir)
        .groupBy("id", "updated_at")
        .agg(F.max(F.struct("name", "is_superhost")).alias("host"))
    )
    later = Window.partitionBy("id").orderBy(F.col("updated_at").asc_nulls_first())
    return versions.select(
        F.col("id").alias("host_id"),
        F.col("host.name").alias("host_name"),
        decode_flag(F.col("host.is_superhost")).alias("is_superhost"),
        F.col("updated_at").alias("valid_from"),
        F.lead("updated_at").over(later).alias("valid_to"),
        F.lead(F.lit(False), 1, True).over(later).alias("is_current"),
    )


HOST_HISTORY_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id, updated_at
                               ORDER BY name DESC NULLS LAST, is_superhost DESC NULLS LAST) AS place
  FROM lodging_hosts
)
SELECT id AS host_id, name AS host_name,
       CASE WHEN is_superhost = 't' THEN TRUE WHEN is_superhost = 'f' THEN FALSE END AS is_superhost,
       updated_at AS valid_from,
       lead(updated_at) OVER (PARTITION BY id ORDER BY updated_at NULLS FIRST) AS valid_to,
       row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST) = 1 AS is_current
FROM ranked WHERE place = 1
"""


# --- incremental review fact -----------------------------------------------

def _has_text(c="comments"):
    return F.col(c).isNotNull()


def planned_review_loads(reviews: DataFrame) -> DataFrame:
    """Every raw review marked with its load's cutoff and whether it is appended."""
    return plan_cursor_loads(reviews, "loaded_at", "date", _has_text())


def fact_reviews(reviews: DataFrame) -> DataFrame:
    """The review fact after applying every load of ``reviews`` in order to an empty target."""
    return m.stg_reviews(planned_review_loads(reviews).where(F.col(APPENDED)))


def lodging_fact_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the incremental load of every review load into a new fact table and return it.

    All loads go in one batch; the cutoff logic applies them in ``loaded_at``
    order, so the table equals load-by-load application (``fact_reviews``).
    """
    path = f"{new_work_dir(spark, 'lodging_fact')}/lodging_fact_reviews"
    apply_review_loads(spark, _reviews(spark, source_dir), path)
    return spark.read.parquet(path).select(*FACT_COLUMNS)


def lodging_fact_reviews_dropped(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reviews with text that the incremental load never stores, with the reason.

    'late' when dated before the stored maximum at its load, 'same_day' when
    dated on it, 'no_date' when the date is missing once the target holds rows.
    """
    planned = planned_review_loads(_reviews(spark, source_dir))
    dropped = planned.where(_has_text() & ~F.col(APPENDED))
    reason = (
        F.when(F.col("date").isNull(), "no_date")
        .when(F.col("date") < F.col(CUTOFF), "late")
        .otherwise("same_day")
    )
    return dropped.select(
        "listing_id",
        F.col("date").alias("review_date"),
        "reviewer_name",
        F.col("comments").alias("review_text"),
        F.col("sentiment").alias("review_sentiment"),
        "loaded_at",
        reason.alias("reason"),
    )


def apply_review_loads(spark: SparkSession, reviews: DataFrame, fact_path: str, batch_id: str | None = None) -> DataFrame:
    """Append the loads in ``reviews`` to the stored review fact; return the appended rows.

    ``batch_id`` names a batch that may hold parts of loads (see ``append_incremental``).
    """
    staged = reviews.select(
        "listing_id",
        F.col("date").alias("review_date"),
        "reviewer_name",
        F.col("comments").alias("review_text"),
        F.col("sentiment").alias("review_sentiment"),
        "loaded_at",
    )
    return append_incremental(
        spark, staged, fact_path, "loaded_at", "review_date", F.col("review_text").isNotNull(),
        FACT_COLUMNS, batch_id,
    )


def backfill_reviews(spark: SparkSession, reviews: DataFrame, fact_path: str) -> DataFrame:
    """Add the reviews with text that the stored fact lacks, each once; return the added rows.

    Loads leave out reviews that come late.  These are older than the fact's
    newest day or have none, so adding them doesn't change what later loads
    append.  Rows are compared in all columns, NULLs being equal; a second
    run finds nothing to add.
    """
    staged = m.stg_reviews(reviews.where(_has_text()))
    table = LoadTable(spark, fact_path, staged.schema)
    table.create_if_absent()
    load_id = new_load_id()
    table.append(staged.subtract(table.read()), load_id)
    return table.read_load(load_id)


def lodging_fact_reviews_backfill(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load every review load into a new fact table, add what the loads lost and return the whole fact."""
    path = f"{new_work_dir(spark, 'lodging_fact')}/lodging_fact_reviews"
    reviews = _reviews(spark, source_dir)
    apply_review_loads(spark, reviews, path)
    backfill_reviews(spark, reviews, path)
    return spark.read.parquet(path).select(*FACT_COLUMNS)


# --- refresh and checks ------------------------------------------------------

LISTING_CHECKS = [
    CheckSpec("lodging_listings_cleansed", "listing_id", "unique"),
    CheckSpec("lodging_listings_cleansed", "listing_id", "not_null"),
]


def lodging_quality_tests(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality_report({"lodging_listings_cleansed": lodging_listings_cleansed(spark, source_dir)}, LISTING_CHECKS)


def refresh(spark: SparkSession, source_dir: str, root: str) -> DataFrame:
    """Build every lodging model: views, the listing-host table and the review fact.

    Staging models become session views, the cleansed models stay unstored,
    the listing-host table gets a new build under ``root`` and the review fact
    under ``root`` receives the loads it has not stored yet.  Returns one row
    per published or written model with its row count.
    """
    views = {
        "lodging_stg_hosts": materialize_view(lodging_stg_hosts(spark, source_dir), "lodging_stg_hosts"),
        "lodging_stg_listings": materialize_view(lodging_stg_listings(spark, source_dir), "lodging_stg_listings"),
        "lodging_stg_reviews": materialize_view(lodging_stg_reviews(spark, source_dir), "lodging_stg_reviews"),
    }
    lwh = materialize_table(lodging_listings_with_hosts(spark, source_dir), f"{root}/lodging_listings_with_hosts")
    apply_review_loads(spark, _reviews(spark, source_dir), f"{root}/lodging_fact_reviews")
    counts = {name: df.count() for name, df in views.items()}
    counts["lodging_listings_with_hosts"] = lwh.count()
    counts["lodging_fact_reviews"] = spark.read.parquet(f"{root}/lodging_fact_reviews").count()
    materialize_table(lodging_quality_tests(spark, source_dir), f"{root}/lodging_quality_tests")
    return spark.createDataFrame(list(counts.items()), "model string, rows bigint")


def lodging_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    return refresh(spark, source_dir, new_work_dir(spark, "lodging"))


def lodging_source_freshness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Newest update of hosts and listings and newest review date, against a 20-day limit."""
    listings = lodging_listings_cleansed(spark, source_dir)
    parts = [
        check_freshness(_hosts(spark, source_dir), "lodging_hosts", "updated_at", AS_OF, 20, None),
        check_freshness(listings, "lodging_listings", "updated_at", AS_OF, 20, None),
        check_freshness(_reviews(spark, source_dir), "lodging_reviews", "date", AS_OF, 20, None),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


# --- reports -------------------------------------------------------------------

def _distinct_reviews(spark, source_dir) -> DataFrame:
    """Reviews with comments, rows equal in every column counted once."""
    return _reviews(spark, source_dir).where(_has_text()).distinct()


def lodging_price_by_room_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Listing and priced counts, mean, exact median and range of price per room type."""
    lst = lodging_listings_cleansed(spark, source_dir).select("room_type", "price")
    stats = lst.groupBy("room_type").agg(
        F.count("*").alias("listings"),
        F.count("price").alias("priced"),
        F.avg("price").alias("avg_price"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )
    med = exact_median(lst, ["room_type"], "price", "median_price")
    out = stats.alias("s").join(med.alias("m"), F.col("s.room_type").eqNullSafe(F.col("m.room_type")), "left")
    return out.select(
        "s.room_type",
        F.col("listings").cast("bigint"),
        F.col("priced").cast("bigint"),
        "avg_price",
        "min_price",
        "max_price",
        "median_price",
    )


PRICE_BY_ROOM_TYPE_SQL = """
WITH l AS (
  SELECT room_type,
         CASE WHEN regexp_full_match(trim(replace(replace(price, '$', ''), ',', '')),
                                     '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(trim(replace(replace(price, '$', ''), ',', '')) AS DOUBLE) END AS price
  FROM lodging_listings
)
SELECT room_type, COUNT(*)::BIGINT AS listings, COUNT(price)::BIGINT AS priced,
       AVG(price) AS avg_price, MIN(price) AS min_price, MAX(price) AS max_price,
       quantile_cont(price, 0.5) AS median_price
FROM l GROUP BY room_type
"""


def lodging_sentiment_by_room_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Review count and share of each sentiment within a room type."""
    rv = _distinct_reviews(spark, source_dir).select("listing_id", "sentiment")
    lst = lodging_listings_cleansed(spark, source_dir).select("listing_id", "room_type")
    counts = rv.join(lst, "listing_id", "left").groupBy("room_type", "sentiment").agg(
        F.count("*").alias("reviews")
    )
    w = Window.partitionBy("room_type")
    return counts.select(
        "room_type",
        "sentiment",
        F.col("reviews").cast("bigint"),
        (F.col("reviews") / F.sum("reviews").over(w)).alias("share"),
    )


SENTIMENT_BY_ROOM_TYPE_SQL = """
WITH r AS (SELECT DISTINCT * FROM lodging_reviews WHERE comments IS NOT NULL),
c AS (
  SELECT l.room_type, r.sentiment, COUNT(*) AS reviews
  FROM r LEFT JOIN lodging_listings l ON l.id = r.listing_id
  GROUP BY l.room_type, r.sentiment
)
SELECT room_type, sentiment, reviews::BIGINT AS reviews,
       reviews / SUM(reviews) OVER (PARTITION BY room_type) AS share
FROM c
"""


def lodging_listing_monthly_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reviews and reviews with non-blank text per listing and UTC month."""
    rv = _distinct_reviews(spark, source_dir)
    return rv.groupBy("listing_id", utc_month(F.col("date")).alias("month")).agg(
        F.count("*").cast("bigint").alias("reviews"),
        F.count_if(F.trim("comments") != "").cast("bigint").alias("with_text"),
    )


LISTING_MONTHLY_REVIEWS_SQL = """
SELECT listing_id, strftime(timezone('UTC', date), '%Y-%m') AS month,
       COUNT(*)::BIGINT AS reviews, COUNT(*) FILTER (WHERE trim(comments) <> '')::BIGINT AS with_text
FROM (SELECT DISTINCT * FROM lodging_reviews WHERE comments IS NOT NULL)
GROUP BY 1, 2
"""


def lodging_top_reviewed_listings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 100 most reviewed listings (ties by listing id) with their names."""
    counts = _distinct_reviews(spark, source_dir).groupBy("listing_id").agg(F.count("*").alias("reviews"))
    top = top_n(counts, 100, [F.desc("reviews"), F.asc("listing_id")])
    names = lodging_listings_cleansed(spark, source_dir).select("listing_id", "listing_name")
    return top.join(names, "listing_id", "left").select(
        "rank", "listing_id", "listing_name", F.col("reviews").cast("bigint")
    )


TOP_REVIEWED_LISTINGS_SQL = """
WITH c AS (
  SELECT listing_id, COUNT(*) AS reviews
  FROM (SELECT DISTINCT * FROM lodging_reviews WHERE comments IS NOT NULL)
  GROUP BY listing_id
), t AS (
  SELECT listing_id, reviews, ROW_NUMBER() OVER (ORDER BY reviews DESC, listing_id ASC) AS rank
  FROM c
)
SELECT t.rank::INTEGER AS rank, t.listing_id, l.name AS listing_name, t.reviews::BIGINT AS reviews
FROM t LEFT JOIN lodging_listings l ON l.id = t.listing_id
WHERE t.rank <= 100
"""


def lodging_duplicate_hosts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Host ids exported more than once: row count, distinct versions, conflict flag."""
    hosts = _hosts(spark, source_dir)
    versions = hosts.groupBy(*hosts.columns).agg(F.count("*").alias("__n"))
    return (
        versions.groupBy("id")
        .agg(F.sum("__n").cast("bigint").alias("rows"), F.count("*").cast("bigint").alias("versions"))
        .where(F.col("rows") > 1)
        .withColumn("conflicting", F.col("versions") > 1)
    )


DUPLICATE_HOSTS_SQL = """
WITH v AS (SELECT id, name, is_superhost, created_at, updated_at, COUNT(*) AS n
           FROM lodging_hosts GROUP BY ALL)
SELECT id, SUM(n)::BIGINT AS rows, COUNT(*)::BIGINT AS versions, COUNT(*) > 1 AS conflicting
FROM v GROUP BY id HAVING SUM(n) > 1
"""


def lodging_host_portfolio(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per host id of the listings: listings, room types, mean price, and whether the host exists."""
    lst = lodging_listings_cleansed(spark, source_dir).withColumn("hid", m.host_key(F.col("host_id")))
    agg = lst.where(F.col("hid").isNotNull()).groupBy("hid").agg(
        F.count("*").cast("bigint").alias("listings"),
        F.count_distinct("room_type").cast("bigint").alias("room_types"),
        F.avg("price").alias("avg_price"),
    )
    known = _hosts(spark, source_dir).select(F.col("id").alias("hid")).distinct().withColumn("known", F.lit(True))
    return agg.join(known, "hid", "left").select(
        F.col("hid").alias("host_id"), "listings", "room_types", "avg_price",
        F.coalesce("known", F.lit(False)).alias("known"),
    )


HOST_PORTFOLIO_SQL = """
WITH l AS (
  SELECT TRY_CAST(trim(CAST(host_id AS VARCHAR)) AS BIGINT) AS hid, room_type,
         CASE WHEN regexp_full_match(trim(replace(replace(price, '$', ''), ',', '')),
                                     '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(trim(replace(replace(price, '$', ''), ',', '')) AS DOUBLE) END AS price
  FROM lodging_listings
)
SELECT hid AS host_id, COUNT(*)::BIGINT AS listings, COUNT(DISTINCT room_type)::BIGINT AS room_types,
       AVG(price) AS avg_price, hid IN (SELECT id FROM lodging_hosts) AS known
FROM l WHERE hid IS NOT NULL GROUP BY hid
"""


def lodging_reviewers_per_listing_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct reviewer names per listing from HLL sketches (lgK 14, ~0.8% error)."""
    return (
        _reviews(spark, source_dir)
        .groupBy("listing_id")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("reviewer_name", 14)).cast("double").alias("est_reviewers"))
    )


FACT_REVIEWS_SQL = """
WITH per_load AS (
  SELECT loaded_at, MAX(date) AS m, COUNT(*) AS c
  FROM lodging_reviews WHERE comments IS NOT NULL GROUP BY loaded_at
), cut AS (
  SELECT loaded_at,
         MAX(m) OVER (ORDER BY loaded_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS cutoff,
         COALESCE(SUM(c) OVER (ORDER BY loaded_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) = 0 AS empty
  FROM per_load
)
SELECT r.listing_id, r.date AS review_date, r.reviewer_name, r.comments AS review_text,
       r.sentiment AS review_sentiment
FROM lodging_reviews r JOIN cut USING (loaded_at)
WHERE r.comments IS NOT NULL
  AND (cut.empty OR (r.date IS NOT NULL AND (cut.cutoff IS NULL OR r.date > cut.cutoff)))
"""


# --- sentiment model -----------------------------------------------------------

def _review_key(df: DataFrame):
    return F.xxhash64("listing_id", "date", "reviewer_name", "comments")


def sentiment_training_split(spark: SparkSession, source_dir: str, holdout_percent: int = 20):
    """(train, holdout) of labelled reviews with text, split by a stable row hash."""
    labelled = _distinct_reviews(spark, source_dir).where(
        F.col("sentiment").isNotNull() & (F.trim("comments") != "")
    )
    bucket = F.pmod(_review_key(labelled), F.lit(100))
    return labelled.where(bucket >= holdout_percent), labelled.where(bucket < holdout_percent)


def lodging_sentiment_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Label reviews that lack a sentiment with a model learned from labelled reviews.

    Trains on every labelled review with text and scores every review with
    text but no sentiment.  Returns listing_id, review_date, reviewer_name,
    predicted_sentiment and confidence.
    """
    from kilnflow.plans.sentiment import predict_sentiment, train_sentiment

    reviews = _distinct_reviews(spark, source_dir).where(F.trim("comments") != "")
    model = train_sentiment(reviews.where(F.col("sentiment").isNotNull()), "comments", "sentiment")
    unlabelled = reviews.where(F.col("sentiment").isNull())
    return predict_sentiment(model, unlabelled, "comments").select(
        "listing_id",
        F.col("date").alias("review_date"),
        "reviewer_name",
        "predicted_sentiment",
        "confidence",
    )
