"""Data checks in the style of declared model tests.

A check passes when it returns no rows.  ``quality_report`` runs many checks
and returns one summary row per check; ``check_freshness`` compares the
newest load time of a table with warn and error limits.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """Non-NULL values of ``col`` that occur more than once, with their counts."""
    return (
        df.where(F.col(col).isNotNull())
        .groupBy(col)
        .agg(F.count("*").alias("n_records"))
        .where(F.col("n_records") > 1)
    )


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows where ``col`` is NULL."""
    return df.where(F.col(col).isNull())


def check_no_nulls(df: DataFrame) -> DataFrame:
    """Rows where any column is NULL."""
    return df.where(reduce(lambda a, b: a | b, [F.col(c).isNull() for c in df.columns]))


@dataclass(frozen=True)
class CheckSpec:
    """A declared check: ``test`` is 'unique', 'not_null' or 'no_nulls' ('*' column)."""

    model: str
    column_name: str
    test: str


def _null_failures(model: str, df: DataFrame, specs: list[CheckSpec]) -> DataFrame:
    """Failures of all NULL checks of one model, counted in a single pass over it."""
    checked = [df.columns if spec.test == "no_nulls" else [spec.column_name] for spec in specs]
    counts = df.agg(
        *[
            F.count_if(reduce(lambda a, b: a | b, [F.col(c).isNull() for c in columns])).alias(f"failures_{k}")
            for k, columns in enumerate(checked)
        ]
    )
    return counts.select(F.inline(F.array(*[_summary(spec, F.col(f"failures_{k}")) for k, spec in enumerate(specs)])))


def _summary(spec: CheckSpec, failures: Column) -> Column:
    return F.struct(
        F.lit(spec.model).alias("model"),
        F.lit(spec.column_name).alias("column_name"),
        F.lit(spec.test).alias("test"),
        failures.cast("bigint").alias("failures"),
    )


def quality_report(models: dict[str, DataFrame], checks: list[CheckSpec]) -> DataFrame:
    """One row per check: model, column_name, test, failures, status ('pass'/'fail').

    A 'unique' check groups its column; all other checks of a model share one pass.
    """
    parts, null_checks = [], {}
    for spec in checks:
        if spec.test == "unique":
            repeated = check_unique(models[spec.model], spec.column_name).agg(F.count("*").alias("n"))
            parts.append(repeated.select(_summary(spec, F.col("n")).alias("s")).select("s.*"))
        elif spec.test in ("not_null", "no_nulls"):
            null_checks.setdefault(spec.model, []).append(spec)
        else:
            raise ValueError(f"unknown test {spec.test!r}")
    parts += [_null_failures(model, models[model], specs) for model, specs in null_checks.items()]
    out = reduce(DataFrame.unionByName, parts)
    return out.withColumn("status", F.when(F.col("failures") == 0, "pass").otherwise("fail"))


def failing_rows(models: dict[str, DataFrame], checks: list[CheckSpec]) -> DataFrame:
    """The rows that fail each check: model, column_name, test, value, failing_row.

    All rows that share a repeated value fail 'unique', and ``value`` is that
    value as text.  ``failing_row`` is the whole row as JSON, NULLs included.
    """
    parts = []
    for spec in checks:
        df, value = models[spec.model], F.lit(None).cast("string")
        row = F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"})
        if spec.test == "unique":
            value = F.col(spec.column_name).cast("string")
            failing = df.join(check_unique(df, spec.column_name), spec.column_name, "left_semi")
        elif spec.test == "not_null":
            failing = check_not_null(df, spec.column_name)
        elif spec.test == "no_nulls":
            failing = check_no_nulls(df)
        else:
            raise ValueError(f"unknown test {spec.test!r}")
        parts.append(
            failing.select(
                F.lit(spec.model).alias("model"),
                F.lit(spec.column_name).alias("column_name"),
                F.lit(spec.test).alias("test"),
                value.alias("value"),
                row.alias("failing_row"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def check_freshness(
    df: DataFrame,
    source: str,
    loaded_col: str | Column,
    as_of: dt.datetime,
    warn_after_days: float,
    error_after_days: float | None,
    name_col: str = "source",
) -> DataFrame:
    """One row: source, max_loaded_at, age_days, status.

    status is 'pass' when age_days <= warn limit, 'warn' when <= error limit
    (or when there is no error limit), and 'error' beyond it or when the
    table holds no value at all.
    """
    c = F.col(loaded_col) if isinstance(loaded_col, str) else loaded_col
    as_of_col = F.lit(as_of).cast(T.TimestampType())
    agg = df.agg(F.max(c).alias("max_loaded_at"))
    age = (F.unix_micros(as_of_col) - F.unix_micros(F.col("max_loaded_at"))) / F.lit(86_400_000_000.0)
    status = F.when(F.col("max_loaded_at").isNull(), "error").when(F.col("age_days") <= warn_after_days, "pass")
    if error_after_days is None:
        status = status.otherwise("warn")
    else:
        status = status.when(F.col("age_days") <= error_after_days, "warn").otherwise("error")
    return (
        agg.select(F.lit(source).alias(name_col), "max_loaded_at")
        .withColumn("age_days", age.cast("double"))
        .withColumn("status", status)
    )
