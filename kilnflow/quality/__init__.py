"""Declared data checks: each returns its violating rows or a summary row."""

from kilnflow.quality.checks import (
    CheckSpec,
    check_freshness,
    check_no_nulls,
    check_not_null,
    check_unique,
    quality_report,
)

__all__ = ["CheckSpec", "check_freshness", "check_no_nulls", "check_not_null", "check_unique", "quality_report"]
