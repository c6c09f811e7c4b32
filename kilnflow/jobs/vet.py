"""Veterinary adverse-event jobs: land the paged feed, build the star, analyse it.

Every function named like a model takes ``(spark, source_dir)`` where
``source_dir`` holds ``vet_report_pages.parquet``.  Silver and gold models
are computed from the reports a landing of all pages would store (the first
page bringing each content wins), so they need no intermediate writes;
``vet_feed_load``, ``vet_load_audit`` and ``vet_star_refresh`` run the real
landing job into tables under the shared work folder.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kilnflow.functions.dates import SENTINEL_DATE
from kilnflow.operators.components import connected_components
from kilnflow.operators.dedupe import earliest_batch_rows
from kilnflow.operators.running import running_sum
from kilnflow.operators.signal import disproportionality
from kilnflow.plans import vet as m
from kilnflow.quality.checks import CheckSpec, check_freshness, quality_report
from kilnflow.quality.profile import json_profile
from kilnflow.session import new_work_dir, read_table, spread_for_parsing, work_root
from kilnflow.sinks.hash_index import without_stored
from kilnflow.sinks.tables import LOAD_COL, LoadTable, materialize_table, new_load_id
from kilnflow.sources.feed import (
    current_reports,
    offered_reports,
    open_pages,
    page_offer_counts,
    page_reports,
    rejected_pages,
)
from kilnflow.sources.recorded_feed import replay_fetch

PAGES = "vet_report_pages"
# Fixed as-of time of the freshness report.
AS_OF = dt.datetime(2024, 12, 31, tzinfo=dt.timezone.utc)

RAW_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("unique_aer_id_number", T.StringType()),
        T.StructField("raw_payload", T.StringType()),
        T.StructField("_hash_id", T.StringType()),
        T.StructField("_created_at", T.TimestampType()),
    ]
)
REJECT_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("reason", T.StringType()),
    ]
)

BATCH_ORDER = ["fetched_at", "page_id"]


def _stamp(df: DataFrame, load_time: Column | None) -> DataFrame:
    ts = F.current_timestamp() if load_time is None else load_time
    return df.select(
        F.col("page_id").cast("bigint"),
        "unique_aer_id_number",
        "raw_payload",
        "_hash_id",
        ts.cast("timestamp").alias("_created_at"),
    )


def raw_reports(pages: DataFrame, load_time: Column | None = None) -> DataFrame:
    """The rows a page-by-page landing of ``pages`` into an empty table stores.

    A report is stored by the first page (by fetched_at, then page_id) that
    offers its content; repeats within that page are all stored.
    ``load_time`` defaults to each page's fetched_at, which keeps a replay
    reproducible.
    """
    kept = earliest_batch_rows(offered_reports(pages), "_hash_id", BATCH_ORDER)
    return _stamp(kept, F.col("fetched_at") if load_time is None else load_time)


AUDIT_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("offered", T.LongType()),
        T.StructField("inserted", T.LongType()),
        T.StructField("skipped", T.LongType()),
        T.StructField("total", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)


def _matched(rows: DataFrame, others: DataFrame, how: str) -> DataFrame:
    """``rows`` that have ("left_semi") or lack ("left_anti") a row in ``others`` with equal columns, NULLs being equal."""
    same = [F.col(f"rows.{c}").eqNullSafe(F.col(f"others.{c}")) for c in others.columns]
    return rows.alias("rows").join(others.alias("others"), same, how)


def land_feed_pages(
    spark: SparkSession,
    pages: DataFrame,
    raw_path: str,
    quarantine_path: str | None = None,
    load_time: Column | None = None,
    load_id: str | None = None,
) -> DataFrame:
    """Land a batch of feed pages into the raw report table at ``raw_path``.

    Creates the table if absent, quarantines unusable pages, appends every
    offered report whose content hash is not stored yet (the earliest page of
    the batch bringing it wins) and returns the per-page audit: page_id,
    offered, inserted, skipped, total.  Replaying pages appends nothing,
    neither reports nor quarantined pages.
    ``load_time`` stamps ``_created_at`` (default: the current time).
    ``load_id`` names the load's partition and must be new.

    The parsed pages are persisted for the length of the load, so the
    quarantine, the append and the audit parse them once; the audit is stored
    next to the table (``<raw_path>_audit``) and read back.
    """
    table = LoadTable(spark, raw_path, RAW_SCHEMA)
    table.create_if_absent()
    audit_table = LoadTable(spark, f"{raw_path}_audit", AUDIT_SCHEMA)
    audit_table.create_if_absent()
    load_id = load_id or new_load_id()
    opened = open_pages(pages).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if quarantine_path is not None:
            quarantine = LoadTable(spark, quarantine_path, REJECT_SCHEMA)
            quarantine.create_if_absent()
            held = quarantine.read().select("page_id", "fetched_at")
            rejected = rejected_pages(opened).select(*[f.name for f in REJECT_SCHEMA.fields])
            quarantine.append(_matched(rejected, held, "left_anti"), load_id)
        reports = page_reports(opened)
        stored = table.read_with_load().where(F.col(LOAD_COL) != load_id).drop(LOAD_COL)
        before = stored.count()
        offered = reports.where(F.col("raw_payload").isNotNull())
        # Which page brings a content first is settled without the report texts, so these are shuffled once.
        contents = offered.select(*BATCH_ORDER, "_hash_id").distinct()
        new = without_stored(earliest_batch_rows(contents, "_hash_id", BATCH_ORDER), table, "_hash_id")
        fresh = _matched(offered, new, "left_semi")
        table.append(_stamp(fresh, load_time), load_id)
        inserted = table.read_load(load_id).groupBy("page_id").agg(F.count("*").alias("inserted"))
        audit = (
            page_offer_counts(reports)
            .join(inserted, "page_id", "left")
            .select(
                "page_id",
                "fetched_at",
                "offered",
                F.coalesce("inserted", F.lit(0)).cast("bigint").alias("inserted"),
            )
            .withColumn("skipped", F.col("offered") - F.col("inserted"))
        )
        audit = running_sum(audit, BATCH_ORDER, "inserted", "total", base=before)
        audit_table.append(audit.select(*[f.name for f in AUDIT_SCHEMA.fields]), load_id)
    finally:
        opened.unpersist()
    return audit_table.read_load(load_id)


def _pages(spark: SparkSession, source_dir: str) -> DataFrame:
    return spread_for_parsing(read_table(spark, source_dir, PAGES))


def _landed(spark: SparkSession, source_dir: str) -> tuple[LoadTable, DataFrame]:
    root = new_work_dir(spark, "vet_feed")
    audit = land_feed_pages(
        spark, _pages(spark, source_dir), f"{root}/raw_reports", f"{root}/rejected_pages",
        load_time=F.col("fetched_at"),
    )
    return LoadTable(spark, f"{root}/raw_reports", RAW_SCHEMA), audit


# --- landing -----------------------------------------------------------------

def vet_feed_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land every page into a new raw table and return the stored rows."""
    table, _ = _landed(spark, source_dir)
    return table.read()


def vet_load_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-page counts of the landing: offered, inserted, skipped, running total."""
    _, audit = _landed(spark, source_dir)
    return audit.orderBy("fetched_at", "page_id").drop("fetched_at")


def vet_feed_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pages that yield no reports, with the reason ('status' or 'unparseable')."""
    return rejected_pages(_pages(spark, source_dir))


FEED_REJECTS_SQL = """
SELECT page_id, fetched_at, http_status,
       CASE WHEN http_status IS NULL OR http_status <> 200 THEN 'status' ELSE 'unparseable' END AS reason
FROM vet_report_pages
WHERE http_status IS NULL OR http_status <> 200 OR body IS NULL
   OR NOT coalesce(CASE WHEN json_valid(body)
                        THEN json_type(body) = 'OBJECT' AND json_type(body, '$.results') = 'ARRAY' END, false)
"""


def fetch_feeds(spark: SparkSession, responses: DataFrame, root: str) -> DataFrame:
    """Fetch all pages of the recorded feeds into a new page table under ``root``, which every job here can read."""
    replay_fetch(responses).write.parquet(f"{root}/{PAGES}.parquet")
    return read_table(spark, root, PAGES)


def vet_feed_fetch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fetch every feed in ``vet_feed_responses`` into a new page table and return it."""
    return fetch_feeds(spark, read_table(spark, source_dir, "vet_feed_responses"), new_work_dir(spark, "vet_pages"))


FETCHED_SCHEMA = T.StructType(
    [
        T.StructField("url", T.StringType()),
        T.StructField("page_id", T.LongType()),
        T.StructField("requested_skip", T.IntegerType()),
        T.StructField("requested_limit", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)


def poll_feeds(spark: SparkSession, responses: DataFrame, root: str) -> LoadTable:
    """Fetch the pages that the feeds have added since the last poll and land their reports under ``root``.

    ``responses`` are the answers that the feeds give now (see ``replay_fetch``).
    A page that is stored is not fetched again; a request without an answer
    ends its feed until a later poll.  Fetched pages are stored before they
    are landed, and a poll first lands those that an interrupted one left, so
    polls can stop anywhere and none loses or repeats a page.  Returns the raw
    report table.
    """
    fetched = LoadTable(spark, f"{root}/pages", FETCHED_SCHEMA)
    fetched.create_if_absent()
    new = replay_fetch(responses).join(fetched.read().select("url"), "url", "left_anti")
    fetched.append(new.select(*FETCHED_SCHEMA.names), new_load_id())
    raw = LoadTable(spark, f"{root}/raw_reports", RAW_SCHEMA)
    landed = {name.split(".")[0] for name in raw.complete_loads()}
    for load in fetched.complete_loads():
        if load not in landed:
            pages = fetched.read_load(load).drop("url")
            land_feed_pages(spark, pages, raw.path, f"{root}/rejected_pages", load_id=f"{load}.{new_load_id()}")
    return raw


FETCHED_PAGES_SQL = """
WITH asked AS (
  SELECT url, http_status, body, regexp_extract(url, '^(.*)[?]skip=', 1) AS feed,
         CAST(regexp_extract(url, 'skip=([0-9]+)', 1) AS INTEGER) AS requested_skip
  FROM vet_feed_responses WHERE url LIKE '%&limit=100'
), placed AS (
  SELECT *, row_number() OVER (PARTITION BY feed ORDER BY requested_skip) - 1 AS place,
         count(CASE WHEN http_status = 404 THEN 1 END) OVER (
           PARTITION BY feed ORDER BY requested_skip ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW
         ) - CASE WHEN http_status = 404 THEN 1 ELSE 0 END AS ended
  FROM asked WHERE requested_skip % 100 = 0
)
SELECT url, requested_skip, 100 AS requested_limit, http_status, body
FROM placed WHERE requested_skip = 100 * place AND ended = 0
"""


def vet_current_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    """The current version of every report: the one delivered last, stored by the landing or not."""
    return current_reports(_pages(spark, source_dir))


def vet_payload_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every field path and JSON type in the stored reports: reports that hold it, and occurrences in all."""
    return json_profile(raw_reports(_pages(spark, source_dir)), "raw_payload").withColumnRenamed("texts", "reports")


# --- silver ------------------------------------------------------------------

def _stg(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged reports, checkpointed once so every model of a query reads them without re-parsing pages."""
    work_root(spark)
    return m.stg_payload(raw_reports(_pages(spark, source_dir))).checkpoint()


def vet_stg_payload(spark: SparkSession, source_dir: str) -> DataFrame:
    return m.stg_payload(raw_reports(_pages(spark, source_dir)))


def vet_events(spark: SparkSession, source_dir: str) -> DataFrame:
    return m.events(vet_stg_payload(spark, source_dir))


def vet_drugs(spark: SparkSession, source_dir: str) -> DataFrame:
    return m.drugs(vet_stg_payload(spark, source_dir))


def vet_reactions(spark: SparkSession, source_dir: str) -> DataFrame:
    return m.reactions(vet_stg_payload(spark, source_dir))


def vet_outcomes(spark: SparkSession, source_dir: str) -> DataFrame:
    return m.outcomes(vet_stg_payload(spark, source_dir))


# --- gold --------------------------------------------------------------------

def vet_dim_case(spark: SparkSession, source_dir: str) -> DataFrame:
    return m.dim_case(vet_events(spark, source_dir))


def vet_dim_animal(spark: SparkSession, source_dir: str) -> DataFrame:
    return m.dim_animal(vet_events(spark, source_dir))


def vet_dim_receiver(spark: SparkSession, source_dir: str) -> DataFrame:
    return m.dim_receiver(vet_events(spark, source_dir))


def vet_dim_drug(spark: SparkSession, source_dir: str) -> DataFrame:
    return m.dim_drug(vet_drugs(spark, source_dir))


def vet_dim_outcome(spark: SparkSession, source_dir: str) -> DataFrame:
    return m.dim_outcome(vet_outcomes(spark, source_dir))


def vet_dim_reaction(spark: SparkSession, source_dir: str) -> DataFrame:
    return m.dim_reaction(vet_reactions(spark, source_dir))


def vet_fact_event(spark: SparkSession, source_dir: str) -> DataFrame:
    return m.fact_event(vet_events(spark, source_dir))


def vet_fact_drug(spark: SparkSession, source_dir: str) -> DataFrame:
    return m.fact_drug(vet_drugs(spark, source_dir))


def vet_fact_outcome(spark: SparkSession, source_dir: str) -> DataFrame:
    return m.fact_outcome(vet_outcomes(spark, source_dir))


def vet_fact_reaction(spark: SparkSession, source_dir: str) -> DataFrame:
    return m.fact_reaction(vet_reactions(spark, source_dir))


def star_models(stg: DataFrame) -> dict[str, DataFrame]:
    """The four silver tables, six dimensions and four facts built from staged reports."""
    ev, dr, rc, oc = m.events(stg), m.drugs(stg), m.reactions(stg), m.outcomes(stg)
    return {
        "vet_events": ev,
        "vet_drugs": dr,
        "vet_reactions": rc,
        "vet_outcomes": oc,
        "vet_dim_case": m.dim_case(ev),
        "vet_dim_animal": m.dim_animal(ev),
        "vet_dim_drug": m.dim_drug(dr),
        "vet_dim_outcome": m.dim_outcome(oc),
        "vet_dim_reaction": m.dim_reaction(rc),
        "vet_dim_receiver": m.dim_receiver(ev),
        "vet_fact_event": m.fact_event(ev),
        "vet_fact_drug": m.fact_drug(dr),
        "vet_fact_outcome": m.fact_outcome(oc),
        "vet_fact_reaction": m.fact_reaction(rc),
    }


# Declared checks of the raw table and the star's dimensions.
DECLARED_CHECKS = [
    CheckSpec("vet_feed_load", "_hash_id", "unique"),
    CheckSpec("vet_feed_load", "_hash_id", "not_null"),
    CheckSpec("vet_dim_case", "report_id", "not_null"),
    CheckSpec("vet_dim_case", "unique_aer_id_number", "not_null"),
    CheckSpec("vet_dim_case", "unique_aer_id_number", "unique"),
    CheckSpec("vet_dim_animal", "animal_id", "unique"),
    CheckSpec("vet_dim_animal", "*", "no_nulls"),
    CheckSpec("vet_dim_drug", "drug_id", "unique"),
    CheckSpec("vet_dim_reaction", "reaction_id", "unique"),
    CheckSpec("vet_dim_receiver", "receiver_id", "unique"),
    CheckSpec("vet_dim_outcome", "outcome_id", "not_null"),
    CheckSpec("vet_dim_outcome", "outcome_id", "unique"),
]


def quality_tests(raw: DataFrame, models: dict[str, DataFrame]) -> DataFrame:
    return quality_report({"vet_feed_load": raw, **models}, DECLARED_CHECKS)


def checked_models(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """The raw table and the star models that the declared checks are about."""
    work_root(spark)
    raw = raw_reports(_pages(spark, source_dir)).checkpoint()
    return {"vet_feed_load": raw, **star_models(m.stg_payload(raw))}


def vet_quality_tests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Failure count and status of every declared check."""
    return quality_report(checked_models(spark, source_dir), DECLARED_CHECKS)


def refresh_star(
    spark: SparkSession, pages: DataFrame, root: str, load_time: Column | None = None
) -> tuple[DataFrame, DataFrame]:
    """Land ``pages`` and rebuild every star table under ``root``.

    Returns (one row per written model with its row count, the declared
    checks run on the written tables).  Each table gets a new build that
    replaces the previous one for readers, so a rerun on the same input
    leaves the same tables.
    """
    land_feed_pages(spark, pages, f"{root}/raw_reports", f"{root}/rejected_pages", load_time)
    raw = LoadTable(spark, f"{root}/raw_reports", RAW_SCHEMA).read()
    written: dict[str, DataFrame] = {}
    counts = []

    def store(models: dict[str, DataFrame]) -> None:
        for name, df in models.items():
            seen = Observation()  # counts the rows while they are written
            written[name] = materialize_table(df.observe(seen, F.count(F.lit(1)).alias("rows")), f"{root}/{name}")
            counts.append((name, seen.get["rows"]))

    stg = m.stg_payload(raw).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        silver = ("vet_events", "vet_drugs", "vet_reactions", "vet_outcomes")
        store({name: df for name, df in star_models(stg).items() if name in silver})
    finally:
        stg.unpersist()
    ev, dr, rc, oc = (written[k] for k in silver)
    store(
        {
            "vet_dim_case": m.dim_case(ev),
            "vet_dim_animal": m.dim_animal(ev),
            "vet_dim_drug": m.dim_drug(dr),
            "vet_dim_outcome": m.dim_outcome(oc),
            "vet_dim_reaction": m.dim_reaction(rc),
            "vet_dim_receiver": m.dim_receiver(ev),
            "vet_fact_event": m.fact_event(ev),
            "vet_fact_drug": m.fact_drug(dr),
            "vet_fact_outcome": m.fact_outcome(oc),
            "vet_fact_reaction": m.fact_reaction(rc),
        }
    )
    summary = spark.createDataFrame(counts, "model string, rows bigint")
    checks = materialize_table(quality_tests(raw, written), f"{root}/vet_quality_tests")
    return summary, checks


def vet_star_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the feed and rebuild the whole star; one row per written table."""
    summary, _ = refresh_star(spark, _pages(spark, source_dir), new_work_dir(spark, "vet_star"))
    return summary


def vet_source_freshness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Age of the newest raw load against the 90-day warn and 100-day error limits."""
    raw = raw_reports(_pages(spark, source_dir))
    return check_freshness(raw, "vet_feed_load", "_created_at", AS_OF, 90, 100)


# --- checks and analyses -----------------------------------------------------

def fact_key_orphans(models: dict[str, DataFrame]) -> DataFrame:
    """Fact key values that have no row in their dimension, with fact row counts."""
    links = [
        ("vet_fact_event", "animal_id", "vet_dim_animal"),
        ("vet_fact_event", "receiver_id", "vet_dim_receiver"),
        ("vet_fact_drug", "drug_id", "vet_dim_drug"),
        ("vet_fact_outcome", "outcome_id", "vet_dim_outcome"),
        ("vet_fact_reaction", "reaction_id", "vet_dim_reaction"),
    ]
    parts = []
    for fact, key, dim in links:
        counts = models[fact].groupBy(key).agg(F.count("*").alias("rows"))
        missing = counts.join(models[dim].select(key), key, "left_anti")
        parts.append(
            missing.select(
                F.lit(fact).alias("fact"),
                F.lit(key).alias("key_column"),
                F.col(key).alias("key_value"),
                F.col("rows").cast("bigint"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def vet_fact_key_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    return fact_key_orphans(star_models(_stg(spark, source_dir)))


def vet_report_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report ids stored with two or more distinct contents, and the pages that brought them."""
    raw = raw_reports(_pages(spark, source_dir))
    return (
        raw.where(F.col("unique_aer_id_number").isNotNull())
        .groupBy("unique_aer_id_number")
        .agg(
            F.count_distinct("_hash_id").alias("versions"),
            F.min("page_id").alias("first_page_id"),
            F.max("page_id").alias("last_page_id"),
        )
        .where(F.col("versions") >= 2)
        .select("unique_aer_id_number", F.col("versions").cast("bigint"), "first_page_id", "last_page_id")
    )


def serious_ingredients_by_species(models: dict[str, DataFrame]) -> DataFrame:
    """Distinct serious reports per (species, ingredient), ranked within species."""
    serious = (
        models["vet_events"]
        .where(F.lower(F.trim("serious_ae")) == "true")
        .select("unique_aer_id_number", "species")
        .distinct()
    )
    ingredients = (
        models["vet_drugs"]
        .where(F.col("drug_name") != m.NA)
        .select("unique_aer_id_number", "drug_name")
        .distinct()
    )
    counts = (
        serious.join(ingredients, "unique_aer_id_number")
        .groupBy("species", "drug_name")
        .agg(F.count("*").cast("bigint").alias("serious_reports"))
    )
    w = Window.partitionBy("species").orderBy(F.desc("serious_reports"))
    return counts.withColumn("rank", F.rank().over(w).cast("int"))


def vet_serious_ingredients_by_species(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which active ingredients appear in the most serious reports, per species."""
    return serious_ingredients_by_species(star_models(_stg(spark, source_dir)))


def vet_reaction_signal_prr(spark: SparkSession, source_dir: str) -> DataFrame:
    """PRR of each ingredient and reaction term seen together in at least 3 reports."""
    stg = _stg(spark, source_dir)
    dr = m.drugs(stg).where(F.col("drug_name") != m.NA)
    rc = m.reactions(stg).where(F.col("veddra_term_name") != m.NA)
    return disproportionality(
        dr.where(F.col("unique_aer_id_number").isNotNull()),
        rc.where(F.col("unique_aer_id_number").isNotNull()),
        "unique_aer_id_number",
        "drug_name",
        "veddra_term_name",
    )


def vet_outcomes_by_species_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct reports per species, receive month and medical outcome."""
    models = star_models(_stg(spark, source_dir))
    ev = (
        models["vet_events"]
        .where(F.col("original_receive_date") != F.lit(SENTINEL_DATE))
        .select("unique_aer_id_number", "species", F.date_format("original_receive_date", "yyyy-MM").alias("receive_month"))
        .distinct()
    )
    oc = models["vet_outcomes"].select("unique_aer_id_number", "medical_status").distinct()
    return (
        ev.join(oc, "unique_aer_id_number")
        .groupBy("species", "receive_month", "medical_status")
        .agg(F.count_distinct("unique_aer_id_number").cast("bigint").alias("reports"))
    )


def vet_ingredient_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ingredients grouped by co-reporting: smallest reachable name and group size."""
    dr = m.drugs(_stg(spark, source_dir)).where(F.col("drug_name") != m.NA)
    return connected_components(dr, "drug_name", "unique_aer_id_number")


def vet_top_reactions_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Frequent reaction terms per species from a bounded frequent-items sketch.

    Each species keeps an ``approx_top_k`` summary tracking at most 10,000
    terms; terms whose estimate reaches 1.5% of the species' reaction rows
    are listed with their estimated count.
    """
    models = star_models(_stg(spark, source_dir))
    species = models["vet_events"].select("unique_aer_id_number", "species").distinct()
    rows = models["vet_reactions"].select("unique_aer_id_number", "veddra_term_name").join(species, "unique_aer_id_number")
    summary = rows.groupBy("species").agg(
        F.count("*").alias("n"),
        F.expr("approx_top_k(veddra_term_name, 100, 10000)").alias("top"),
    )
    return (
        summary.select("species", "n", F.explode("top").alias("t"))
        .select("species", "n", F.col("t.item").alias("veddra_term_name"), F.col("t.count").cast("bigint").alias("est_count"))
        .where(F.col("est_count") >= F.col("n") * 0.015)
        .drop("n")
    )
