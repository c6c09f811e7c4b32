"""Publish every stored model of the four domains by name, in layered schemas.

The views run SQL on the raw files and tables, so they always show current
input.  The tables are rebuilt in full, but for the review fact, which grows
by the loads that it has not stored yet.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kilnflow.jobs import human, lodging, vet
from kilnflow.quality.columns import column_profile
from kilnflow.session import new_work_dir, read_table, spread_for_parsing
from kilnflow.sinks.catalog import publish_files, publish_table, publish_view
from kilnflow.sinks.tables import current_build

NUMBER = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"


def _key(column: str) -> str:
    """Text of digits as a number; other text fails the query."""
    wrong = f"CAST(raise_error(concat('{column} is not an integer: ', {column})) AS BIGINT)"
    number = f"try_cast(CASE WHEN {column} RLIKE r'^\\d+$' THEN {column} END AS BIGINT)"
    return f"CASE WHEN {column} IS NOT NULL THEN coalesce({number}, {wrong}) END AS {column}"


def _date(column: str, kind: str = "TIMESTAMP_NTZ") -> str:
    """Text yyyyMMdd as a date; anything else is the last day of 9999."""
    day = f"CASE WHEN {column} RLIKE r'^\\d{{8}}$' THEN try_to_date({column}, 'yyyyMMdd') END"
    return f"CAST(coalesce({day}, DATE'9999-12-31') AS {kind}) AS {column}"


def _rounded(column: str) -> str:
    number = f"try_cast(CASE WHEN {column} RLIKE r'{NUMBER}' THEN trim({column}) END AS DECIMAL(38, 10))"
    return f"coalesce(try_cast(round({number}, 0) AS INT), -1) AS {column}"


def _or(default: str, *columns: str) -> str:
    return ", ".join(f"coalesce({c}, '{default}') AS {c}" for c in columns)


#: The typed views over the raw tables of the archives, by name: the table and what is selected from it.
ARCHIVE_VIEWS = {
    "human_demographics": (
        "SRC_DEMO",
        f"""{_key("primaryid")}, {_key("caseid")}, try_cast(caseversion AS BIGINT) AS caseversion, i_f_code, rept_cod, e_sub,
        {", ".join(map(_date, ("event_dt", "mfr_dt", "init_fda_dt", "fda_dt", "rept_dt")))},
        {_or("n/a", "auth_num", "mfr_num", "mfr_sndr", "lit_ref")}, {_rounded("age")}, {_or("n/a", "age_cod", "age_grp")},
        coalesce(sex, 'n/a') AS gender, {_rounded("wt")}, {_or("n/a", "wt_cod", "to_mfr", "occp_cod")},
        coalesce(reporter_country, occr_country, 'n/a') AS origin_country""",
    ),
    "human_drugs": (
        "SRC_DRUG",
        f"""{_key("primaryid")}, {_key("caseid")}, try_cast(drug_seq AS INT) AS drug_seq, drugname, val_vbm,
        {_or("n/a", "prod_ai")}, {_or("Unknown", "route")}, {_or("UNK", "dose_vbm")},
        {_or("n/a", "cum_dose_unit", "dechal", "rechal", "lot_num")}, {_date("exp_dt", "DATE")}, {_or("-1", "nda_num")},
        {_rounded("dose_amt")}, {_or("n/a", "dose_unit", "dose_form", "dose_freq")}""",
    ),
    "human_outcomes": ("SRC_OUTC", f"{_key('primaryid')}, {_key('caseid')}, outc_cod"),
    "human_reactions": ("SRC_REAC", f"{_key('primaryid')}, {_key('caseid')}, pt"),
}

#: The views over raw Parquet files, by full name: the file's table and what is selected from it.
FILE_VIEWS = {
    "staging.lodging_stg_hosts": (
        "lodging_hosts",
        """id AS host_id, name AS host_name, created_at, updated_at,
        CASE is_superhost WHEN 't' THEN true WHEN 'f' THEN false END AS is_superhost""",
    ),
    "staging.lodging_stg_listings": (
        "lodging_listings",
        """CAST(id AS STRING) AS listing_id, listing_url, name AS listing_name, room_type, minimum_nights,
        CAST(host_id AS STRING) AS host_id, price, created_at, updated_at""",
    ),
    "staging.lodging_stg_reviews": (
        "lodging_reviews",
        "listing_id, date AS review_date, reviewer_name, comments AS review_text, sentiment AS review_sentiment",
    ),
    "bronze.shop_users": ("shop_users", "*"),
    "bronze.shop_products": ("shop_products", "*"),
    "bronze.shop_orders": ("shop_orders", "*"),
    "bronze.shop_reviews": ("shop_reviews", "*"),
}

#: The views over published views.
SHOP_VIEWS = {
    "silver.retail_orders": """SELECT id,
        date_from_unix_date(CAST(floor(unix_micros(created_at) / 86400000000) AS INT)) AS order_date,
        user_id, product_id, quantity, unit_price, quantity * unit_price AS order_amount FROM bronze.shop_orders""",
    "silver.retail_products": """SELECT id, created_at, title AS product_name, category, ean, vendor, price
        FROM bronze.shop_products""",
    "silver.retail_users": """SELECT id, created_at, city, state, year(birth_date) AS birth_year, source AS sales_channel
        FROM bronze.shop_users""",
}

SILVER_REPORTS = ("vet_events", "vet_drugs", "vet_reactions", "vet_outcomes")


def publish(spark: SparkSession, source_dir: str, root: str) -> list[tuple[str, str]]:
    """Build all models from the raw tables in ``source_dir`` and publish them; (full name, kind) of each.

    Tables are stored under ``root``.  Publishing again from the same ``root``
    appends only new reports, archives and review loads to what is stored and
    replaces every other table with a new build.
    """
    published = []

    def view(name: str, query: str) -> None:
        publish_view(spark, name, query)
        published.append((name, "view"))

    # The raw report table, its star, and the raw tables of the archives.
    pages = spread_for_parsing(read_table(spark, source_dir, vet.PAGES))
    star, _ = vet.refresh_star(spark, pages, f"{root}/vet", load_time=F.col("fetched_at"))
    human.load_archives(spark, read_table(spark, source_dir, human.ARCHIVES), f"{root}/human", F.col("received_at"))
    reports = "SELECT _hash_id, _created_at, try_parse_json(raw_payload) AS raw_payload"
    view("staging.vet_stg_payload", f"{reports} FROM parquet.`{root}/vet/raw_reports`")
    for name, (table, columns) in ARCHIVE_VIEWS.items():
        view(f"staging.{name}", f"SELECT {columns} FROM parquet.`{root}/human/{table}`")
    for name, (table, columns) in FILE_VIEWS.items():
        view(name, f"SELECT {columns} FROM parquet.`{source_dir.rstrip('/')}/{table}.parquet`")
    for name, query in SHOP_VIEWS.items():
        view(name, query)

    for (model,) in star.select("model").collect():
        name = f"{'intermediate' if model in SILVER_REPORTS else 'gold'}.{model}"
        build = current_build(spark, f"{root}/vet/{model}")
        publish_files(spark, name, spark.read.parquet(build).schema, build)
        published.append((name, "table"))
    listings = "lodging_listings_with_hosts"
    publish_table(lodging.lodging_listings_with_hosts(spark, source_dir), f"dim.{listings}", f"{root}/{listings}")
    fact = f"{root}/lodging_fact_reviews"
    appended = lodging.apply_review_loads(spark, read_table(spark, source_dir, "lodging_reviews"), fact)
    publish_files(spark, "fct.lodging_fact_reviews", appended.schema, fact)
    return [*published, (f"dim.{listings}", "table"), ("fct.lodging_fact_reviews", "table")]


def relation_sizes(spark: SparkSession, relations: list[tuple[str, str]]) -> DataFrame:
    """(schema_name, relation_name, kind, rows) of each relation, counted by reading it by name."""
    counts = [
        spark.table(name).agg(F.count("*").alias("rows")).select(
            F.lit(name.split(".")[0]).alias("schema_name"), F.lit(name.split(".")[1]).alias("relation_name"),
            F.lit(kind).alias("kind"), "rows",
        )
        for name, kind in relations
    ]
    return reduce(DataFrame.unionByName, counts)


def warehouse_publish(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish all models in a new warehouse and list them with their row counts."""
    return relation_sizes(spark, publish(spark, source_dir, new_work_dir(spark, "warehouse")))


def warehouse_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish all models in a new warehouse and profile every column of each, reading it by name."""
    published = publish(spark, source_dir, new_work_dir(spark, "warehouse"))
    profiles = [
        column_profile(spark.table(name), not_estimated=("_created_at",)).select(
            F.lit(name.split(".")[1]).alias("relation_name"), "*"
        )
        for name, _ in published
    ]
    return reduce(DataFrame.unionByName, profiles)
