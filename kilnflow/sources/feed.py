"""Paged JSON feed: usable pages, rejected pages and the reports they offer.

A page row carries (page_id, fetched_at, http_status, body).  Each body is
parsed once, over Arrow batches, into its list of reports; every
report is re-rendered as compact JSON with sorted keys, so two reports that
are equal JSON values (whatever their key order or spacing) get the same
text and the same content hash.  Rendering is done in Python because it
must keep numbers exactly as written (``30.0`` stays ``30.0``, not ``30``),
which Spark's JSON and variant functions normalize; everything after the
rendering runs in Spark.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf

from kilnflow.functions.hashing import sha256_hex

PARSED_PAGE = T.StructType(
    [
        T.StructField("usable", T.BooleanType()),
        T.StructField(
            "reports",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("unique_aer_id_number", T.StringType()),
                        T.StructField("raw_payload", T.StringType()),
                    ]
                )
            ),
        ),
    ]
)

ARROW_PAGE = pa.struct(
    {"usable": pa.bool_(), "reports": pa.list_(pa.struct({"unique_aer_id_number": pa.string(), "raw_payload": pa.string()}))}
)
PARSED_BYTES = 4_000_000

# The parser runs in Python workers, which need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _reject_constant(name: str):
    raise ValueError(f"not JSON: {name}")


def page_reports_of(body: str | None) -> tuple[bool, list[dict] | None]:
    """(usable, reports) of one body; a usable body is a JSON object whose ``results`` is an array."""
    if body is None:
        return False, None
    try:
        doc = json.loads(body, parse_constant=_reject_constant)
    except (ValueError, RecursionError):
        return False, None
    results = doc.get("results") if isinstance(doc, dict) else None
    if not isinstance(results, list):
        return False, None
    out = []
    for r in results:
        uid = r.get("unique_aer_id_number") if isinstance(r, dict) else None
        if uid is not None and not isinstance(uid, str):
            uid = json.dumps(uid)
        out.append({"unique_aer_id_number": uid, "raw_payload": json.dumps(r, sort_keys=True, separators=(",", ":"))})
    return True, out


def _parse(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each page's columns but the body, and what ``page_reports_of`` finds in it.

    Reports are handed on whenever they reach ``PARSED_BYTES``, so memory does
    not grow with the number of pages in a batch.
    """
    for batch in batches:
        kept = [c for c in batch.schema.names if c != "body"]
        begin, size, parsed = 0, 0, []
        for k, body in enumerate(batch["body"], 1):
            usable, reports = page_reports_of(body.as_py())
            parsed.append({"usable": usable, "reports": reports})
            size += sum(len(r["raw_payload"]) for r in reports or [])
            if size >= PARSED_BYTES or k == len(batch):
                columns = [batch[c].slice(begin, k - begin) for c in kept]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(parsed, ARROW_PAGE)], [*kept, "__p"])
                begin, size, parsed = k, 0, []


@arrow_udf(PARSED_PAGE)
def parse_page_bodies(bodies: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """``page_reports_of`` over Arrow batches of bodies."""
    for parsed in _parse(pa.RecordBatch.from_arrays([b], ["body"]) for b in bodies):
        yield parsed["__p"]


def _parsed(pages: DataFrame) -> DataFrame:
    """The pages' columns but the body, with the parsed body as ``__p``.

    The parser is a column function, not a ``mapInArrow``, so that Spark sees
    that both sides of a self-join read the same reports and parses them once.
    """
    return pages.select("page_id", "fetched_at", "http_status", parse_page_bodies.asNondeterministic()("body").alias("__p"))


def _reason() -> Column:
    """Why a parsed page is not usable; NULL for a usable one."""
    status = F.when(F.col("http_status").isNull() | (F.col("http_status") != 200), F.lit("status"))
    return status.when(~F.col("__p.usable"), F.lit("unparseable"))


def classify_pages(pages: DataFrame) -> DataFrame:
    """Add ``reason``: NULL for a usable page, else 'status' or 'unparseable'.

    A page is usable when its status is 200 and its body is a JSON object
    whose ``results`` is an array (an empty array is usable).
    """
    return _parsed(pages).withColumn("reason", _reason()).drop("__p")


def _with_hash(reports: DataFrame) -> DataFrame:
    return reports.withColumn("_hash_id", F.when(F.col("raw_payload").isNotNull(), sha256_hex(F.col("raw_payload"))))


def open_pages(pages: DataFrame) -> DataFrame:
    """The rows of ``page_reports`` and one row for every unusable page, with ``http_status`` and ``reason``.

    ``rejected_pages`` and ``page_reports`` take the result in place of
    ``pages``.  A caller that needs both persists it and parses the pages once.
    """
    answered = pages.withColumn("body", F.when(F.col("http_status") == 200, F.col("body")))
    reports = F.when(F.col("reason").isNull(), F.col("__p.reports"))
    rows = (
        _parsed(answered)
        .withColumn("reason", _reason())
        .select("page_id", "fetched_at", "http_status", "reason", F.explode_outer(reports).alias("__r"))
    )
    return _with_hash(rows.select("page_id", "fetched_at", "http_status", "reason", "__r.*"))


def _is_open(pages: DataFrame) -> bool:
    return "reason" in pages.columns and "body" not in pages.columns


def rejected_pages(pages: DataFrame) -> DataFrame:
    """One row per unusable page: page_id, fetched_at, http_status, reason."""
    classified = pages if _is_open(pages) else classify_pages(pages)
    return classified.where(F.col("reason").isNotNull()).select("page_id", "fetched_at", "http_status", "reason")


def page_reports(pages: DataFrame) -> DataFrame:
    """One row per report of every usable page, and one row with NULL report text for an empty page.

    Columns: page_id, fetched_at, unique_aer_id_number (the report's
    top-level field as text), raw_payload (compact key-sorted JSON, NULL
    only on an empty page's row) and _hash_id (hex SHA-256 of raw_payload).
    The page bodies are parsed here once; ``offered_reports`` and
    ``page_offer_counts`` both derive from this, so a caller that needs both
    can persist it.
    """
    if _is_open(pages):
        return pages.where(F.col("reason").isNull()).drop("http_status", "reason")
    usable = _parsed(pages.where(F.col("http_status") == 200)).where(F.col("__p.usable"))
    rep = usable.select("page_id", "fetched_at", F.explode_outer("__p.reports").alias("__r"))
    return _with_hash(rep.select("page_id", "fetched_at", "__r.*"))


def page_offer_counts(reports: DataFrame) -> DataFrame:
    """Usable pages with ``offered``, the number of reports in ``results``, from ``page_reports``."""
    return reports.groupBy("page_id", "fetched_at").agg(F.count("raw_payload").cast("bigint").alias("offered"))


def offered_reports(pages: DataFrame) -> DataFrame:
    """One row per report offered by a usable page (see ``page_reports``); repeats inside a page stay."""
    return page_reports(pages).where(F.col("raw_payload").isNotNull())


def current_reports(pages: DataFrame) -> DataFrame:
    """The version of every report that was delivered last: unique_aer_id_number, page_id, fetched_at, raw_payload.

    Of the usable pages that hold the report's id, the one with the greatest
    fetched_at, then page_id, counts, and there the last report with the id.
    Reports without id are left out.
    """
    usable = _parsed(pages.where(F.col("http_status") == 200)).where(F.col("__p.usable"))
    delivered = usable.select("page_id", "fetched_at", F.posexplode("__p.reports").alias("place", "report"))
    last = F.max(F.struct("fetched_at", "page_id", "place", "report.raw_payload")).alias("last")
    current = delivered.where(F.col("report.unique_aer_id_number").isNotNull()).groupBy("report.unique_aer_id_number").agg(last)
    return current.select("unique_aer_id_number", "last.page_id", "last.fetched_at", "last.raw_payload")
