"""Common error schema for the records that a job rejects."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit


def as_errors(
    df: DataFrame,
    stage: str,
    subject_col: str,
    reason: Column | str,
    detail: Column | str | None = None,
) -> DataFrame:
    """Convert rows to the error schema: ``stage``, ``subject`` (file, URL or ID), ``reason``, optional ``detail``."""
    selected = df.select(
        lit(stage), subject_col, reason, lit(None) if detail is None else detail
    )
    errors = selected.toDF("stage", "subject", "reason", "detail")
    return errors.selectExpr(*(f"string({name}) AS {name}" for name in errors.columns))
