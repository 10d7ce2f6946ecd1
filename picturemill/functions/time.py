"""Timestamp arithmetic that is independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr


def time_slot(column: str, minutes: int) -> Column:
    """Return the time bucket index of a ``timestamp_ntz`` column, using buckets of ``minutes`` minutes."""
    return expr(
        f"({column} - TIMESTAMP_NTZ '0001-01-01') DIV INTERVAL {minutes} MINUTES"
    )
