"""Zipped, '$'-delimited quarterly extracts.

Each archive row holds (archive_name, received_at, content) with the ZIP
file as bytes.  A ZIP cannot be split, so one task unzips one archive, but it
only cuts each member into blocks of whole lines.  Spark deals these to all
tasks, and splits them into lines and fields there.
"""

from __future__ import annotations

import io
import posixpath
import sys
import zipfile
from collections.abc import Iterator
from functools import partial

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kilnflow.session import spread_for_parsing

# The four member tables that are loaded, by file-name prefix.
LOADED_TABLES = ("DEMO", "DRUG", "REAC", "OUTC")

# Key fields of each raw table, in hash order.
KEY_FIELDS = {
    "DEMO": ("primaryid", "init_fda_dt", "fda_dt"),
    "DRUG": ("primaryid", "role_cod", "drug_seq", "drugname"),
    "REAC": ("primaryid", "pt"),
    "OUTC": ("primaryid", "outc_cod"),
}

# Columns each raw table is expected to carry, in order; other header
# columns found in a member are kept after these.
TABLE_COLUMNS = {
    "DEMO": (
        "primaryid caseid caseversion i_f_code event_dt mfr_dt init_fda_dt fda_dt rept_cod auth_num "
        "mfr_num mfr_sndr lit_ref age age_cod age_grp sex e_sub wt wt_cod rept_dt to_mfr occp_cod "
        "reporter_country occr_country"
    ).split(),
    "DRUG": (
        "primaryid caseid drug_seq role_cod drugname prod_ai val_vbm route dose_vbm cum_dose_chr "
        "cum_dose_unit dechal rechal lot_num exp_dt nda_num dose_amt dose_unit dose_form dose_freq"
    ).split(),
    "REAC": "primaryid caseid pt drug_rec_act".split(),
    "OUTC": "primaryid caseid outc_cod".split(),
    "THER": "primaryid caseid dsg_drug_seq start_dt end_dt dur dur_cod".split(),
    "INDI": "primaryid caseid indi_drug_seq indi_pt".split(),
}

BLOCK_BYTES = 1_000_000

# The readers below run in Python workers, which need not have this package
# installed; ship their code with the task instead of importing it there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MEMBER_SCHEMA = T.StructType(
    [
        T.StructField("archive_name", T.StringType()),
        T.StructField("received_us", T.LongType()),
        T.StructField("member_name", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)

BLOCK_SCHEMA = (
    "archive_name string, received_us bigint, member_name string, table_name string, header string, first_line bigint, text string"
)


def member_route(member_name: str, tables: tuple[str, ...] = LOADED_TABLES) -> tuple[str | None, str | None]:
    """(table, None) for a member of one of ``tables``, else (None, reason).

    A member is wanted when its path starts with 'ASCII' and ends with
    '.txt' (case-sensitive) and its file name starts with a wanted table's
    name; the reason is 'filtered' or 'unknown_table' otherwise.
    """
    if not (member_name.startswith("ASCII") and member_name.endswith(".txt")):
        return None, "filtered"
    prefix = posixpath.basename(member_name)[:4]
    if prefix in tables:
        return prefix, None
    return None, "unknown_table"


def read_landing_archives(spark, folder: str) -> DataFrame:
    """Every ZIP file directly in a landing folder as (archive_name, received_at, content).

    The arrival time is the file's modification time.  This is the batch
    counterpart of the archive stream.
    """
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.zip")
        .option("recursiveFileLookup", "false")
        .load(folder)
        .select(
            F.element_at(F.split("path", "/"), -1).alias("archive_name"),
            F.col("modificationTime").alias("received_at"),
            "content",
        )
    )


def _members(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        rows = []
        for name, received, content in zip(pdf["archive_name"], pdf["received_us"], pdf["content"]):
            with zipfile.ZipFile(io.BytesIO(content)) as zf:
                for info in zf.infolist():
                    if info.is_dir():
                        continue
                    table, reason = member_route(info.filename)
                    rows.append((name, received, info.filename, table, reason))
        yield pd.DataFrame(rows, columns=[f.name for f in MEMBER_SCHEMA.fields])


def _spread(archives: DataFrame) -> DataFrame:
    """Archive rows ready for the Python readers.

    A large archive table scans as many partitions (each about
    ``spark.sql.files.maxPartitionBytes`` of archives), so each task already
    holds a bounded set of archives and no shuffle is added.  A small table
    that scans as fewer partitions than task slots is spread first so its
    archives unzip in parallel.  Arrival times travel as epoch microseconds
    so no time zone is applied on the way through Python.
    """
    return spread_for_parsing(
        archives.select("archive_name", F.unix_micros("received_at").alias("received_us"), "content")
    )


def _restore_time(df: DataFrame) -> DataFrame:
    cols = [F.timestamp_micros("received_us").alias("received_at") if c == "received_us" else F.col(c) for c in df.columns]
    return df.select(*cols)


def archive_members(archives: DataFrame) -> DataFrame:
    """One row per file member of every archive, with its route.

    Only the ZIP directory is read.  ``table_name`` is set for loaded
    members, ``reason`` for the others.
    """
    return _restore_time(_spread(archives).mapInPandas(_members, MEMBER_SCHEMA))


def _headers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        rows = []
        for content in pdf["content"]:
            with zipfile.ZipFile(io.BytesIO(content)) as zf:
                for info in zf.infolist():
                    table = None if info.is_dir() else member_route(info.filename)[0]
                    if table is not None:
                        with zf.open(info) as raw:
                            rows.append((table, raw.readline().decode("utf-8", "replace").rstrip("\r\n")))
        yield pd.DataFrame(rows, columns=["table_name", "header"])


def archive_headers(archives: DataFrame) -> DataFrame:
    """(table_name, header) of every loaded member; only the first line of each is unzipped."""
    return archives.select("content").mapInPandas(_headers, "table_name string, header string")


def _blocks(batches: Iterator[pd.DataFrame], tables: tuple[str, ...]) -> Iterator[pd.DataFrame]:
    """The text of every wanted member in blocks of whole lines, after a block without text for the member itself."""
    columns = [c.split()[0] for c in BLOCK_SCHEMA.split(", ")]
    for pdf in batches:
        for name, received, content in zip(pdf["archive_name"], pdf["received_us"], pdf["content"]):
            with zipfile.ZipFile(io.BytesIO(content)) as zf:
                for info in zf.infolist():
                    table = None if info.is_dir() else member_route(info.filename, tables)[0]
                    if table is None:
                        continue
                    with zf.open(info) as raw:
                        first = raw.readline()
                        if not first:
                            continue
                        header = first.decode("utf-8", "replace").rstrip("\n").rstrip("\r")
                        member = (name, received, info.filename, table, header)
                        yield pd.DataFrame([(*member, 0, None)], columns=columns)
                        line_no = 1
                        while block := raw.read(BLOCK_BYTES) + raw.readline():
                            yield pd.DataFrame([(*member, line_no, block.decode("utf-8", "replace"))], columns=columns)
                            line_no += block.count(b"\n")


def archive_lines(archives: DataFrame, tables: tuple[str, ...] = LOADED_TABLES) -> DataFrame:
    """One row per data line of every member of the given tables, with its header line.

    Members of other tables are not unzipped.
    Lines end with LF or CRLF; the first line of a member is its header.
    Each member also yields one marker row with a NULL line, so a member
    without data rows is still seen.
    The archive bytes are read once, on the executor that holds the row.
    """
    blocks = _restore_time(_spread(archives).mapInPandas(partial(_blocks, tables=tables), BLOCK_SCHEMA))
    # A few archives hold all lines, so without this a few tasks would do all that follows.
    dealt = blocks.repartition("archive_name", "member_name", "first_line")
    member = ["archive_name", "received_at", "member_name", "table_name", "header"]
    lines = dealt.select(*member, "first_line", F.posexplode_outer(F.split("text", "\n")).alias("place", "line")).select(
        *member,
        (F.col("first_line") + F.coalesce("place", F.lit(0))).alias("line_no"),
        F.rtrim("line", F.lit("\r")).alias("line"),
    )
    return lines.where("line IS NULL OR line != ''")


def columns_from_headers(table: str, headers: list[str]) -> list[str]:
    """The table's expected columns, then any other names in ``headers`` in alphabetical order."""
    named = {c for h in headers for c in h.split("$") if c}
    return TABLE_COLUMNS[table] + sorted(named.difference(TABLE_COLUMNS[table]))


def all_header_columns(lines: DataFrame, tables: tuple[str, ...] = LOADED_TABLES) -> dict[str, list[str]]:
    """Columns of each table from one pass over the distinct headers (one per member)."""
    pairs = lines.select("table_name", "header").distinct().collect()
    return {t: columns_from_headers(t, [h for tt, h in pairs if tt == t]) for t in tables}


def header_columns(lines: DataFrame, table: str) -> list[str]:
    """The table's expected columns followed by any extra header names seen.

    Reads only the distinct headers (one per member), a list bounded by the
    number of members, not by the rows.
    """
    headers = [r[0] for r in lines.where(F.col("table_name") == table).select("header").distinct().collect()]
    return columns_from_headers(table, headers)


def parse_fields(lines: DataFrame, table: str, columns: list[str], keep: tuple[str, ...] = ()) -> DataFrame:
    """Every header-named field of a table's lines as text, empty → NULL.

    Carries archive_name, received_at and the columns of ``lines`` named in ``keep``.
    """
    return split_fields(lines.where((F.col("table_name") == table) & F.col("line").isNotNull()), columns, keep)


def split_fields(lines: DataFrame, columns: list[str], keep: tuple[str, ...] = ()) -> DataFrame:
    """``parse_fields`` for data lines that all belong to one table.

    One expression looks all fields up.  An expression for each column makes
    Spark generate a method so large that the JVM only interprets it.
    Shuffling an array of one row changes nothing, but keeps Spark from
    copying the expression to every place that uses a field.
    """
    names = F.split("header", r"\$", -1).alias("names")
    fields = F.split("line", r"\$", -1).alias("fields")
    wanted = F.array(*[F.lit(c) for c in columns])

    def field(row: Column, name: Column) -> Column:
        return F.get(row["fields"], (F.array_position(row["names"], name) - 1).cast("int"))

    split_once = F.shuffle(F.array(F.struct(names, fields)))
    found = F.transform(split_once, lambda row: F.transform(wanted, lambda name: field(row, name)))[0]
    rows = lines.select("archive_name", "received_at", *keep, found.alias("__v"))
    values = [F.nullif(F.get("__v", F.lit(i)), F.lit("")).alias(c) for i, c in enumerate(columns)]
    return rows.select("archive_name", "received_at", *keep, *values)


def parse_table(
    lines: DataFrame, table: str, columns: list[str] | None = None, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Rows of one raw table (see ``parse_fields``) with ``_hash_id``, the key hash of the row."""
    from kilnflow.functions.hashing import key_hash

    cols = columns if columns is not None else header_columns(lines, table)
    out = parse_fields(lines, table, cols, keep)
    return out.withColumn("_hash_id", key_hash(*[F.col(k) for k in KEY_FIELDS[table]]))
