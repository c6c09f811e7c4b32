"""Screening of exposures, and pairs of them, for events that they are reported with too often."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kilnflow.session import work_root


def _reported(
    exposures: DataFrame, events: DataFrame, report_col: str, exposure_col: str, event_col: str
) -> tuple[DataFrame, DataFrame]:
    """The distinct (r, x) and (r, t) rows of the reports that have both an exposure and an event."""
    # The distinct pairs feed every count; checkpointing them once keeps
    # their (possibly long) lineage from running again for each count.
    work_root(exposures.sparkSession)
    x = exposures.select(F.col(report_col).alias("r"), F.col(exposure_col).alias("x")).distinct().checkpoint()
    e = events.select(F.col(report_col).alias("r"), F.col(event_col).alias("t")).distinct()
    # The stored events are those of reports with both, so no count has to find these reports again.
    e = e.join(x.select("r"), "r", "left_semi").checkpoint()
    return x.join(e.select("r"), "r", "left_semi"), e


def disproportionality(
    exposures: DataFrame,
    events: DataFrame,
    report_col: str,
    exposure_col: str,
    event_col: str,
    min_reports: int = 3,
    with_ror: bool = False,
) -> DataFrame:
    """2x2 counts, PRR (and ROR) of every exposure/event pair seen in >= ``min_reports`` reports.

    ``exposures`` holds (report, exposure) rows and ``events`` (report, event)
    rows; repeats are ignored.  Only reports with at least one exposure and one
    event count (N).  For each pair: a = both, b = exposure only, c = event
    only, d = N - a - b - c.  PRR = (a/(a+b)) / (c/(c+d)), NULL when c = 0;
    ROR = (a*d)/(b*c), NULL when b*c = 0.

    The pair counts come from a join on the report key: each report emits one
    row per (exposure, event) it holds, which is the report's own 2x2 cell and
    is needed for the count.  Marginals are plain aggregates and N is one
    global count.
    """
    x, e = _reported(exposures, events, report_col, exposure_col, event_col)
    n_reports = e.select("r").distinct().count()
    # An exposure or event in fewer than min_reports reports cannot reach
    # a >= min_reports, so it is pruned before the pair join.
    nx = x.groupBy("x").agg(F.count("*").alias("nx"))
    nt = e.groupBy("t").agg(F.count("*").alias("nt"))
    x = x.join(nx.where(F.col("nx") >= min_reports).select("x"), "x", "left_semi")
    e = e.join(nt.where(F.col("nt") >= min_reports).select("t"), "t", "left_semi")
    a = x.join(e, "r").groupBy("x", "t").agg(F.count("*").alias("a")).where(F.col("a") >= min_reports)
    out = (
        a.join(nx, "x")
        .join(nt, "t")
        .select(
            F.col("x").alias(exposure_col),
            F.col("t").alias(event_col),
            F.col("a").cast("bigint").alias("a"),
            (F.col("nx") - F.col("a")).cast("bigint").alias("b"),
            (F.col("nt") - F.col("a")).cast("bigint").alias("c"),
            (F.lit(n_reports) - F.col("nx") - F.col("nt") + F.col("a")).cast("bigint").alias("d"),
        )
    )
    prr = F.when(
        F.col("c") > 0,
        (F.col("a") / (F.col("a") + F.col("b"))) / (F.col("c") / (F.col("c") + F.col("d"))),
    )
    out = out.withColumn("prr", prr.cast("double"))
    if with_ror:
        bc = F.col("b") * F.col("c")
        out = out.withColumn("ror", F.when(bc != 0, (F.col("a") * F.col("d")) / bc).cast("double"))
    return out


def interactions(
    exposures: DataFrame,
    events: DataFrame,
    report_col: str,
    exposure_col: str,
    event_col: str,
    min_reports: int = 3,
) -> DataFrame:
    """Pairs of exposures that are reported with an event more often than each of them alone explains.

    Takes the rows that :func:`disproportionality` takes.  A pair divides the
    reports into those with both exposures, with one of them and with neither.
    The odds of the event in the last three groups give the share of the first
    that is expected to have it; ``omega`` compares that with what is observed
    as a shrunk log2 ratio, above 0 for an interaction.

    Returns (<exposure>_a, <exposure>_b, event, reports, observed, expected,
    omega) for every pair and event with ``observed >= min_reports``, the
    smaller exposure first.  ``expected`` and ``omega`` are NULL when one of
    the three groups has no report without the event.

    Only pairs that occur often enough meet the events of their reports.
    """
    x, e = _reported(exposures, events, report_col, exposure_col, event_col)
    n_reports = e.select("r").distinct().count()
    nx = x.groupBy("x").agg(F.count("*").alias("nx")).where(F.col("nx") >= min_reports)
    nt = e.groupBy("t").agg(F.count("*").alias("nt")).where(F.col("nt") >= min_reports)
    x = x.join(nx.select("x"), "x", "left_semi").checkpoint()
    e = e.join(nt.select("t"), "t", "left_semi")

    def of(rows: DataFrame, side: str) -> DataFrame:
        return rows.select(*[F.col(c).alias({"x": side, "nx": f"n_{side}", "nxt": f"n_{side}t"}.get(c, c)) for c in rows.columns])

    pairs = of(x, "a").join(of(x, "b"), "r").where(F.col("a") < F.col("b"))
    n_ab = pairs.groupBy("a", "b").agg(F.count("*").alias("n_ab")).where(F.col("n_ab") >= min_reports)
    together = pairs.join(n_ab, ["a", "b"]).join(e, "r")
    observed = together.groupBy("a", "b", "t", "n_ab").agg(F.count("*").alias("n_abt"))
    nxt = x.join(e, "r").groupBy("x", "t").agg(F.count("*").alias("nxt")).where(F.col("nxt") >= min_reports)
    counted = observed.where(F.col("n_abt") >= min_reports).join(nt, "t")
    for side in ("a", "b"):
        counted = counted.join(of(nx, side), side).join(of(nxt, side), [side, "t"])

    def odds(reports: str, having: str) -> Column:
        return F.expr(f"CASE WHEN {reports} > {having} THEN ({having}) / ({reports} - ({having})) END")

    neither = odds(f"({n_reports} - n_a - n_b + n_ab)", "(nt - n_at - n_bt + n_abt)")
    only_a, only_b = odds("(n_a - n_ab)", "(n_at - n_abt)"), odds("(n_b - n_ab)", "(n_bt - n_abt)")
    # A sum with NULL is NULL, while greatest() would skip it.
    known = (neither + only_a + only_b).isNotNull()
    joint = F.greatest(neither, only_a) + F.greatest(neither, only_b) - neither
    return counted.select(
        F.col("a").alias(f"{exposure_col}_a"),
        F.col("b").alias(f"{exposure_col}_b"),
        F.col("t").alias(event_col),
        F.col("n_ab").alias("reports"),
        F.col("n_abt").alias("observed"),
        F.when(known, F.col("n_ab") * (1 - 1 / (joint + 1))).alias("expected"),
    ).withColumn("omega", F.log2((F.col("observed") + 0.5) / (F.col("expected") + 0.5)))
