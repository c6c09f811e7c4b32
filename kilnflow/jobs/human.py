"""Human drug-safety jobs: land zipped quarterly extracts, type them, analyse them.

Each function takes ``(spark, source_dir)`` where ``source_dir`` holds
``drug_safety_archives.parquet`` (one row per delivered ZIP).  The raw
tables used by the typed views are the rows an archive-by-archive load into
empty tables stores (the first archive bringing a key hash wins, repeats in
that archive kept), computed without intermediate writes;
``human_archive_load`` runs the real load into tables under the shared work
folder and returns its audit.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kilnflow.functions.dates import SENTINEL_DATE, compact_date, quarter_label
from kilnflow.functions.hashing import sha256_hex
from kilnflow.operators.components import connected_components
from kilnflow.operators.dedupe import earliest_batch_rows
from kilnflow.operators.running import running_sum
from kilnflow.operators.signal import disproportionality, interactions
from kilnflow.operators.topk import top_n
from kilnflow.plans import human as m
from kilnflow.quality.checks import check_freshness
from kilnflow.session import new_work_dir, read_table, work_root
from kilnflow.sinks.hash_index import without_stored
from kilnflow.sinks.tables import (
    BUILD_COL,
    LOAD_COL,
    LoadTable,
    complete_folders,
    materialize_table,
    new_load_id,
    read_current,
    stored_columns_of,
)
from kilnflow.sources.archives import (
    KEY_FIELDS,
    LOADED_TABLES,
    TABLE_COLUMNS,
    all_header_columns,
    archive_headers,
    archive_lines,
    archive_members,
    columns_from_headers,
    header_columns,
    parse_fields,
    parse_table,
    split_fields,
)

ARCHIVES = "drug_safety_archives"
# Fixed as-of time of the freshness report.
AS_OF = dt.datetime(2024, 9, 30, tzinfo=dt.timezone.utc)
BATCH_ORDER = ["received_at", "archive_name"]


def raw_table_name(table: str) -> str:
    return f"SRC_{table}"


def _archives(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, ARCHIVES)


def _stamp(rows: DataFrame, cols: list[str], load_time: Column | None, keep: tuple[str, ...] = ()) -> DataFrame:
    ts = F.col("received_at") if load_time is None else load_time
    return rows.select(*cols, "_hash_id", ts.cast("timestamp").alias("_created_at"), *keep)


def raw_rows(
    archives: DataFrame, table: str, columns: list[str] | None = None, lines: DataFrame | None = None
) -> DataFrame:
    """Rows of one raw table as an archive-by-archive load into an empty table stores them.

    ``_created_at`` is the archive's arrival time, which keeps a replay
    reproducible.  Extra header columns follow the expected ones.  ``lines``
    may pass member lines already read from ``archives``.
    """
    headers = archive_headers(archives) if lines is None else lines
    cols = columns if columns is not None else header_columns(headers, table)
    kept = first_lines(archive_lines(archives, (table,)) if lines is None else lines, table)
    return _stamp(split_fields(kept, cols, keep=("_hash_id",)), cols, None)


def first_lines(lines: DataFrame, table: str) -> DataFrame:
    """The data lines of one table that the first archive with their key hash brings, with that ``_hash_id``.

    Lines are compared as text and only their key fields are read.  Callers
    split the lines that stay, and Spark then reads just the fields in use.
    """
    keyed = parse_table(lines, table, KEY_FIELDS[table], keep=("header", "line"))
    return earliest_batch_rows(keyed.select(*BATCH_ORDER, "header", "line", "_hash_id"), "_hash_id", BATCH_ORDER)


#: What the loader adds to the columns of a raw table.
STAMPS = ("_hash_id", "_created_at")


def _raw_schema(cols: list[str]) -> T.StructType:
    return T.StructType(
        [T.StructField(c, T.StringType()) for c in cols]
        + [T.StructField("_hash_id", T.StringType()), T.StructField("_created_at", T.TimestampType())]
    )


LEDGER_SCHEMA = T.StructType(
    [T.StructField("archive_name", T.StringType()), T.StructField("received_at", T.TimestampType())]
)


def load_archives(
    spark: SparkSession,
    archives: DataFrame,
    root: str,
    load_time: Column | None = None,
    load_id: str | None = None,
) -> DataFrame:
    """Load a batch of archives into the four raw tables under ``root``.

    Creates the tables and the ledger of processed archives if absent, skips
    archives already in the ledger, appends every row whose key hash no
    earlier archive stored (archives in order of arrival, then name), stamps
    ``_created_at`` (default: now), records the archives as processed and
    returns the audit: archive_name, table_name, offered, inserted, skipped,
    total.  Replaying archives appends nothing.  ``load_id`` names the
    load's partitions and must be new.  Columns that a member header brings
    and the stored table lacks are added to the table; a column that a member
    lacks is NULL in its rows.
    """
    load_id = load_id or new_load_id()

    def before_this_load(t: LoadTable) -> DataFrame:
        return t.read_with_load().where(F.col(LOAD_COL) != load_id).drop(LOAD_COL, *t.partition_cols)

    ledger = LoadTable(spark, f"{root}/processed_archives", LEDGER_SCHEMA)
    ledger.create_if_absent()
    audit_table = LoadTable(spark, f"{root}/load_audit", AUDIT_SCHEMA)
    audit_table.create_if_absent()
    todo = archives.join(before_this_load(ledger).select("archive_name"), "archive_name", "left_anti")
    # Unzipped once: every table, count and audit below reads the persisted lines.
    lines = archive_lines(todo).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        _load_tables(spark, lines, root, load_time, load_id, before_this_load, audit_table)
        ledger.append(todo.select("archive_name", "received_at"), load_id)
    finally:
        lines.unpersist()
    return audit_table.read_load(load_id)


AUDIT_SCHEMA = T.StructType(
    [
        T.StructField("archive_name", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("offered", T.LongType()),
        T.StructField("inserted", T.LongType()),
        T.StructField("skipped", T.LongType()),
        T.StructField("total", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)


def _load_tables(spark, lines, root, load_time, load_id, before_this_load, audit_table) -> None:
    audits = []
    found = all_header_columns(lines)
    for table in LOADED_TABLES:
        name = raw_table_name(table)
        stored_columns = [c for c in stored_columns_of(spark, f"{root}/{name}") if c not in STAMPS]
        cols = columns_from_headers(table, found[table] + stored_columns)
        target = LoadTable(spark, f"{root}/{name}", _raw_schema(cols), partition_cols=("archive_name",))
        target.create_or_grow()
        stored = before_this_load(target)
        before = stored.count()
        fresh = split_fields(without_stored(first_lines(lines, table), target, "_hash_id"), cols, keep=("_hash_id",))
        ts = F.current_timestamp() if load_time is None else load_time
        # Otherwise every task writes a file for every archive.
        new_rows = _stamp(fresh, cols, ts, keep=("archive_name",)).hint("rebalance", "archive_name")
        target.append(new_rows, load_id)
        offered = (
            lines.where(F.col("table_name") == table)
            .groupBy("archive_name", "received_at")
            .agg(F.count("line").alias("offered"))
        )
        inserted = target.read_load(load_id).groupBy("archive_name").agg(F.count("*").alias("inserted"))
        audit = (
            offered.join(inserted, "archive_name", "left")
            .select(
                "archive_name",
                "received_at",
                F.lit(name).alias("table_name"),
                F.col("offered").cast("bigint"),
                F.coalesce("inserted", F.lit(0)).cast("bigint").alias("inserted"),
            )
            .withColumn("skipped", F.col("offered") - F.col("inserted"))
        )
        audits.append(running_sum(audit, BATCH_ORDER, "inserted", "total", base=before))
    audit_table.append(
        reduce(DataFrame.unionByName, audits).select(*[f.name for f in AUDIT_SCHEMA.fields]), load_id
    )


def human_archive_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load every archive into new raw tables; the per-archive, per-table audit."""
    root = new_work_dir(spark, "human_raw")
    audit = load_archives(spark, _archives(spark, source_dir), root, load_time=F.col("received_at"))
    return audit.orderBy("received_at", "archive_name", "table_name").drop("received_at")


def human_member_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive members that are not loaded: 'filtered' or 'unknown_table'."""
    return (
        archive_members(_archives(spark, source_dir))
        .where(F.col("reason").isNotNull())
        .select("archive_name", "member_name", "reason")
    )


def _src(spark, source_dir, table):
    return raw_rows(_archives(spark, source_dir), table)


class _Inputs:
    """The raw tables of one query run, unzipped once.

    Queries that combine several raw tables read the archives a single time:
    the member lines are checkpointed to the shared checkpoint folder and
    every table is parsed from that copy.
    """

    def __init__(self, spark: SparkSession, source_dir: str, tables: tuple[str, ...] = LOADED_TABLES):
        work_root(spark)
        self.archives = _archives(spark, source_dir)
        self.lines = archive_lines(self.archives, tables).checkpoint()
        self.columns = all_header_columns(self.lines, tables)
        self._current: DataFrame | None = None

    def src(self, table: str) -> DataFrame:
        return raw_rows(self.archives, table, self.columns[table], lines=self.lines)

    def demographics(self) -> DataFrame:
        return m.demographics(self.src("DEMO"))

    def current(self) -> DataFrame:
        """Primary ids of the current case versions (checkpointed; several inputs use it)."""
        if self._current is None:
            self._current = m.latest_case_version(self.demographics()).select("primaryid").checkpoint()
        return self._current

    def ingredients(self, *more: str) -> DataFrame:
        """(primaryid, ingredient, *more) of current reports; ingredient trimmed and upper-cased, 'N/A' dropped."""
        d = m.drugs(self.src("DRUG")).select("primaryid", F.upper(F.trim("prod_ai")).alias("prod_ai"), *more)
        return d.where(F.col("prod_ai") != "N/A").join(self.current(), "primaryid", "left_semi")

    def terms(self) -> DataFrame:
        r = m.reactions(self.src("REAC")).select("primaryid", F.trim("pt").alias("pt"))
        return r.where(F.col("pt").isNotNull()).join(self.current(), "primaryid", "left_semi")


def human_src_demo(spark: SparkSession, source_dir: str) -> DataFrame:
    return _src(spark, source_dir, "DEMO")


def human_src_drug(spark: SparkSession, source_dir: str) -> DataFrame:
    return _src(spark, source_dir, "DRUG")


def human_src_reac(spark: SparkSession, source_dir: str) -> DataFrame:
    return _src(spark, source_dir, "REAC")


def human_src_outc(spark: SparkSession, source_dir: str) -> DataFrame:
    return _src(spark, source_dir, "OUTC")


def human_source_freshness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Newest load of each raw table against the 90-day warn and 100-day error limits."""
    inputs = _Inputs(spark, source_dir)
    parts = [
        check_freshness(
            raw_rows(inputs.archives, t, list(TABLE_COLUMNS[t]), lines=inputs.lines), raw_table_name(t), "_created_at", AS_OF, 90, 100,
            name_col="table_name",
        )
        for t in LOADED_TABLES
    ]
    return reduce(DataFrame.unionByName, parts)


def human_demographics(spark: SparkSession, source_dir: str) -> DataFrame:
    return m.demographics(human_src_demo(spark, source_dir))


def human_drugs(spark: SparkSession, source_dir: str) -> DataFrame:
    return m.drugs(human_src_drug(spark, source_dir))


def human_outcomes(spark: SparkSession, source_dir: str) -> DataFrame:
    return m.outcomes(human_src_outc(spark, source_dir))


def human_reactions(spark: SparkSession, source_dir: str) -> DataFrame:
    return m.reactions(human_src_reac(spark, source_dir))


def human_latest_case_version(spark: SparkSession, source_dir: str) -> DataFrame:
    return m.latest_case_version(human_demographics(spark, source_dir))


def human_lost_corrections(spark: SparkSession, source_dir: str) -> DataFrame:
    """Skipped archive rows that differ from every row stored under their key hash.

    The load keeps what the first archive with a key hash brings, so a later
    correction of another field is lost.  A row's content is lost when its
    first archive comes after the first archive of its hash; a column that a
    member lacks equals an empty field.  Returns archive_name, table_name,
    primaryid, _hash_id and the row's text, once for every skipped row.
    """
    inputs = _Inputs(spark, source_dir)
    lines = inputs.lines.withColumn("__line", F.col("line"))
    parts = [
        parse_table(lines, table, inputs.columns[table], keep=("__line",)).select(
            "archive_name",
            F.lit(raw_table_name(table)).alias("table_name"),
            "primaryid",
            "_hash_id",
            F.col("__line").alias("line"),
            sha256_hex(F.to_json(F.struct(*inputs.columns[table]))).alias("content"),
            F.struct(*BATCH_ORDER).alias("batch"),
        )
        for table in LOADED_TABLES
    ]
    # Checkpointed, so the lines are split once and the joins see plain columns.
    rows = reduce(DataFrame.unionByName, parts).checkpoint()
    contents = rows.groupBy("table_name", "_hash_id", "content").agg(F.min("batch").alias("brought"))
    stored = contents.groupBy("table_name", "_hash_id").agg(F.min("brought").alias("stored"))
    lost = contents.join(stored, ["table_name", "_hash_id"]).where(F.col("brought") > F.col("stored"))
    return rows.join(lost, ["table_name", "_hash_id", "content"], "left_semi").select(
        "archive_name", "table_name", "primaryid", "_hash_id", "line"
    )


def apply_corrections(spark: SparkSession, archives: DataFrame, root: str) -> dict[str, DataFrame]:
    """Apply ``archives`` to the corrected raw tables under ``root``; a redelivered report replaces its earlier delivery.

    Of each table and primaryid only the rows of the latest archive (by
    received_at, then name) that has any stay, all of them.  Rows without
    primaryid stay from every archive.  Archives can come in any order, and
    an archive that comes again replaces its own rows.  Every table is
    rewritten as a new build, so its readers see all of the change at once.
    """
    work_root(spark)
    lines = archive_lines(archives).withColumn("text", F.col("line")).checkpoint()
    columns = all_header_columns(lines)
    tables = {}
    for table in LOADED_TABLES:
        path = f"{root}/{raw_table_name(table)}"
        rows = parse_fields(lines, table, columns[table], keep=("text",)).select(
            "primaryid", *BATCH_ORDER, F.col("text").alias("line")
        )
        if complete_folders(spark, f"{path}/{BUILD_COL}=*"):
            others = read_current(spark, path).join(archives.select("archive_name"), "archive_name", "left_anti")
            rows = rows.unionByName(others)
        latest = rows.groupBy("primaryid").agg(F.max(F.struct(*BATCH_ORDER)).alias("latest"))
        current = rows.join(latest, "primaryid", "left").where(
            F.col("primaryid").isNull() | (F.struct(*BATCH_ORDER) == F.col("latest"))
        )
        tables[raw_table_name(table)] = materialize_table(current.drop("latest"), path)
    return tables


def human_apply_corrections(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the four raw tables with all corrections applied; every row with its table and archive."""
    tables = apply_corrections(spark, _archives(spark, source_dir), new_work_dir(spark, "human_corrected"))
    parts = [df.select(F.lit(name).alias("table_name"), "primaryid", "archive_name", "line") for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def human_case_line_listing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each current case with the ingredients, indications, reactions, outcomes and first therapy date of its report.

    Lists hold distinct trimmed values in binary order and are empty when the
    report has none.  Therapy dates that are partial or impossible are ignored.
    """
    inputs = _Inputs(spark, source_dir, (*LOADED_TABLES, "THER", "INDI"))

    def values(rows: DataFrame, kind: str, value: Column) -> DataFrame:
        value = F.trim(value)
        return rows.select(F.col("primaryid").try_cast("bigint"), F.lit(kind).alias("kind"), value.alias("value")).where(
            value != ""
        )

    ingredients = m.drugs(inputs.src("DRUG")).select("primaryid", F.upper("prod_ai").alias("prod_ai"))
    indications = parse_fields(inputs.lines, "INDI", inputs.columns["INDI"])
    therapies = parse_fields(inputs.lines, "THER", inputs.columns["THER"])
    start = compact_date(F.col("start_dt"), sentinel=None)
    found = reduce(
        DataFrame.unionByName,
        [
            values(ingredients, "ingredient", F.col("prod_ai")).where(F.col("value") != "N/A"),
            values(indications, "indication", F.col("indi_pt")),
            values(m.reactions(inputs.src("REAC")), "reaction", F.col("pt")),
            values(m.outcomes(inputs.src("OUTC")), "outcome", F.col("outc_cod")),
            values(therapies, "therapy", start.cast("string")),
        ],
    )

    def having(kind: str) -> Column:
        return F.when(F.col("kind") == kind, F.col("value"))

    lists = {"ingredients": "ingredient", "indications": "indication", "reactions": "reaction", "outcomes": "outcome"}
    # Repeats go first, so a report delivered many times is small when it meets its group.
    reports = found.distinct().groupBy("primaryid").agg(
        *[F.sort_array(F.collect_set(having(kind))).alias(name) for name, kind in lists.items()],
        F.min(having("therapy")).cast("date").alias("first_therapy"),
    )
    none = F.array().cast("array<string>")
    return m.latest_case_version(inputs.demographics()).join(reports, "primaryid", "left").select(
        "caseid", "primaryid", "fda_dt", *[F.coalesce(name, none).alias(name) for name in lists], "first_therapy"
    )



def human_drug_reaction_signal(spark: SparkSession, source_dir: str) -> DataFrame:
    """PRR and ROR of every ingredient and reaction term seen together in at least 3 current reports."""
    inputs = _Inputs(spark, source_dir, ("DEMO", "DRUG", "REAC"))
    return disproportionality(inputs.ingredients(), inputs.terms(), "primaryid", "prod_ai", "pt", with_ror=True)


def human_interaction_signal(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of ingredients reported together with a reaction more often than each alone explains."""
    inputs = _Inputs(spark, source_dir, ("DEMO", "DRUG", "REAC"))
    ingredients = inputs.ingredients().withColumnRenamed("prod_ai", "ingredient")
    return interactions(ingredients, inputs.terms(), "primaryid", "ingredient", "pt")


def human_onset_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quartiles of the days from the start of therapy with an ingredient to the event, per reaction term.

    Of a current report count the earliest known event date and, for each
    ingredient, the earliest complete start date of a therapy with a drug that
    holds it.  Reports that lack either, or whose therapy starts after the
    event, don't count for that ingredient.
    """
    inputs = _Inputs(spark, source_dir, ("DEMO", "DRUG", "REAC", "THER"))
    event = F.col("event_dt").cast("date")
    events = (
        inputs.demographics()
        .where(event != F.lit(SENTINEL_DATE))
        .join(inputs.current(), "primaryid", "left_semi")
        .groupBy("primaryid")
        .agg(F.min(event).alias("event"))
    )
    starts = (
        parse_fields(inputs.lines, "THER", inputs.columns["THER"])
        .select(
            F.col("primaryid").try_cast("bigint").alias("primaryid"),
            F.col("dsg_drug_seq").try_cast("int").alias("drug_seq"),
            compact_date(F.col("start_dt"), sentinel=None).alias("start"),
        )
        .groupBy("primaryid", "drug_seq")
        .agg(F.min("start").alias("start"))
    )
    days = F.date_diff("event", "start")
    onsets = (
        inputs.ingredients("drug_seq")
        .distinct()
        .join(starts, ["primaryid", "drug_seq"])
        .groupBy("primaryid", "prod_ai")
        .agg(F.min("start").alias("start"))
        .join(events, "primaryid")
        .select("primaryid", "prod_ai", days.alias("days"))
        .where("days >= 0")
    )
    # The quartiles are exact; they keep one count for each number of days, not for each report.
    quartiles = {"p25_days": 0.25, "median_days": 0.5, "p75_days": 0.75}
    return (
        onsets.join(inputs.terms().distinct(), "primaryid")
        .groupBy("prod_ai", "pt")
        .agg(
            F.count("*").alias("reports"),
            *[F.expr(f"CAST(percentile_disc({q}) WITHIN GROUP (ORDER BY days) AS INT)").alias(c) for c, q in quartiles.items()],
        )
    )


def human_serious_outcomes_by_drug(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current reports per ingredient, and how many of them record death, life threat or hospitalisation."""
    inputs = _Inputs(spark, source_dir)
    ing = inputs.ingredients().distinct()
    code = F.upper(F.trim("outc_cod"))
    flags = (
        m.outcomes(inputs.src("OUTC"))
        .groupBy("primaryid")
        .agg(
            F.max(code == "DE").alias("de"),
            F.max(code == "LT").alias("lt"),
            F.max(code == "HO").alias("ho"),
        )
    )
    j = ing.join(flags, "primaryid", "left")
    return j.groupBy("prod_ai").agg(
        F.count("*").cast("bigint").alias("reports"),
        F.count_if(F.coalesce("de", F.lit(False))).cast("bigint").alias("deaths"),
        F.count_if(F.coalesce("lt", F.lit(False))).cast("bigint").alias("life_threatening"),
        F.count_if(F.coalesce("ho", F.lit(False))).cast("bigint").alias("hospitalised"),
    )


def human_reports_by_country_quarter(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct reports, cases and expedited reports per origin country and receipt quarter."""
    d = human_demographics(spark, source_dir).where(
        F.col("fda_dt") != F.lit(SENTINEL_DATE).cast("timestamp_ntz")
    )
    return d.groupBy("origin_country", quarter_label(F.col("fda_dt")).alias("quarter")).agg(
        F.count_distinct("primaryid").cast("bigint").alias("reports"),
        F.count_distinct("caseid").cast("bigint").alias("cases"),
        F.count_distinct(F.when(F.col("rept_cod") == "EXP", F.col("primaryid"))).cast("bigint").alias("expedited"),
    )


def human_age_quantiles_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact count and approximate age quartiles (rank error 0.1%) of current reports per gender."""
    inputs = _Inputs(spark, source_dir, ("DEMO",))
    d = inputs.demographics().join(inputs.current(), "primaryid")
    ages = d.where((F.col("age_cod") == "YR") & (F.col("age") >= 0))
    q = F.percentile_approx("age", [0.25, 0.5, 0.75], 1000)
    return ages.groupBy("gender").agg(F.count("*").cast("bigint").alias("n"), q.alias("q")).select(
        "gender", "n",
        F.col("q")[0].cast("int").alias("p25"),
        F.col("q")[1].cast("int").alias("p50"),
        F.col("q")[2].cast("int").alias("p75"),
    )


def human_distinct_cases_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct cases per origin country from an HLL sketch (lgK 16, ~0.4% error)."""
    return human_demographics(spark, source_dir).groupBy("origin_country").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("caseid", 16)).cast("double").alias("est_cases")
    )


def human_reaction_pair_top(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 50 pairs of reaction terms reported together in the most current reports."""
    t = _Inputs(spark, source_dir, ("DEMO", "REAC")).terms().distinct()
    a = t.select("primaryid", F.col("pt").alias("pt_a"))
    b = t.select("primaryid", F.col("pt").alias("pt_b"))
    pairs = (
        a.join(b, "primaryid")
        .where(F.col("pt_a") < F.col("pt_b"))
        .groupBy("pt_a", "pt_b")
        .agg(F.count("*").cast("bigint").alias("reports"))
    )
    top = top_n(pairs, 50, [F.desc("reports"), F.asc("pt_a"), F.asc("pt_b")])
    return top.select("rank", "pt_a", "pt_b", "reports")


def human_duplicate_case_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clusters of current reports that likely describe the same patient and event.

    Two current reports are linked when they carry the same manufacturer
    report number, or when they agree on event date, age, sex and origin
    country (all known) and share at least one reaction term.  Links are
    followed transitively: connected components over report-key memberships,
    never report pairs, so a key shared by many reports costs one row per
    report.  Returns every report of a cluster spanning at least two case
    ids: caseid, primaryid, cluster_id (smallest primaryid of the cluster)
    and cluster_size (reports in it).
    """
    inputs = _Inputs(spark, source_dir)
    d = inputs.demographics().join(inputs.current(), "primaryid", "left_semi").dropDuplicates(["primaryid"])
    mfr = d.where(F.col("mfr_num") != "n/a").select(
        "primaryid", F.concat(F.lit("mfr:"), F.col("mfr_num")).alias("k")
    )
    known = (
        (F.col("event_dt") != F.lit(SENTINEL_DATE).cast("timestamp_ntz"))
        & (F.col("age") >= 0)
        & (F.col("gender") != "n/a")
        & (F.col("origin_country") != "n/a")
    )
    fingerprint = F.concat_ws(
        "#", F.lit("fp"), F.col("event_dt").cast("string"), F.col("age").cast("string"), "gender", "origin_country"
    )
    fp = (
        d.where(known)
        .select("primaryid", fingerprint.alias("fp"))
        .join(inputs.terms().distinct(), "primaryid")
        .select("primaryid", F.concat_ws("#", "fp", "pt").alias("k"))
    )
    comp = connected_components(mfr.unionByName(fp), "primaryid", "k")
    clustered = comp.join(d.select("primaryid", "caseid"), "primaryid")
    spans = clustered.groupBy("component").agg(F.count_distinct("caseid").alias("cases"))
    return clustered.join(spans.where(F.col("cases") >= 2), "component").select(
        "caseid", "primaryid", F.col("component").alias("cluster_id"), F.col("component_size").alias("cluster_size")
    )
