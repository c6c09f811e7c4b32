"""Human drug-safety reports: typed views over the raw text tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilnflow.functions.casts import rounded_int, strict_bigint
from kilnflow.functions.dates import compact_date

NA = "n/a"


def _ids(df: DataFrame) -> list:
    return [
        strict_bigint(F.col("primaryid"), "primaryid").alias("primaryid"),
        strict_bigint(F.col("caseid"), "caseid").alias("caseid"),
    ]


def _ts(c: str):
    return compact_date(F.col(c)).cast("timestamp_ntz").alias(c)


def demographics(demo: DataFrame) -> DataFrame:
    """One typed row per raw demographics row; no version is picked."""
    def na(c: str, out: str | None = None):
        return F.coalesce(F.col(c), F.lit(NA)).alias(out or c)

    return demo.select(
        *_ids(demo),
        F.col("caseversion").try_cast("bigint").alias("caseversion"),
        "i_f_code",
        "rept_cod",
        "e_sub",
        _ts("event_dt"),
        _ts("mfr_dt"),
        _ts("init_fda_dt"),
        _ts("fda_dt"),
        _ts("rept_dt"),
        na("auth_num"),
        na("mfr_num"),
        na("mfr_sndr"),
        na("lit_ref"),
        rounded_int(F.col("age")).alias("age"),
        na("age_cod"),
        na("age_grp"),
        na("sex", "gender"),
        rounded_int(F.col("wt")).alias("wt"),
        na("wt_cod"),
        na("to_mfr"),
        na("occp_cod"),
        F.coalesce("reporter_country", "occr_country", F.lit(NA)).alias("origin_country"),
    )


def drugs(drug: DataFrame) -> DataFrame:
    """One typed row per raw drug row, with defaults for missing values."""
    def d(c: str, v: str):
        return F.coalesce(F.col(c), F.lit(v)).alias(c)

    return drug.select(
        *_ids(drug),
        F.col("drug_seq").try_cast("int").alias("drug_seq"),
        "drugname",
        "val_vbm",
        d("prod_ai", NA),
        d("route", "Unknown"),
        d("dose_vbm", "UNK"),
        d("cum_dose_unit", NA),
        d("dechal", NA),
        d("rechal", NA),
        d("lot_num", NA),
        compact_date(F.col("exp_dt")).alias("exp_dt"),
        d("nda_num", "-1"),
        rounded_int(F.col("dose_amt")).alias("dose_amt"),
        d("dose_unit", NA),
        d("dose_form", NA),
        d("dose_freq", NA),
    )


def outcomes(outc: DataFrame) -> DataFrame:
    return outc.select(*_ids(outc), "outc_cod")


def reactions(reac: DataFrame) -> DataFrame:
    return reac.select(*_ids(reac), "pt")


def latest_case_version(demo_typed: DataFrame) -> DataFrame:
    """Per non-NULL caseid, the row with the largest caseversion, then latest fda_dt, then largest primaryid.

    A partial ``max`` of a struct, so a case with many rows is reduced
    map-side.
    """
    best = F.max(F.struct("caseversion", "fda_dt", "primaryid")).alias("b")
    return (
        demo_typed.where(F.col("caseid").isNotNull())
        .groupBy("caseid")
        .agg(best)
        .select("caseid", "b.primaryid", "b.caseversion", "b.fda_dt")
    )
