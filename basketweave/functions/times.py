"""Timestamp arithmetic that is independent of the session time zone."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import expr


def epoch_micros(column: str) -> Column:
    """Convert a timestamp without a time zone to microseconds since the Unix epoch."""
    elapsed_sql = (
        f"CAST(`{column}` AS TIMESTAMP_NTZ) - TIMESTAMP_NTZ '1970-01-01 00:00:00'"
    )
    return expr(f"({elapsed_sql}) div INTERVAL '0.000001' SECOND")


def duration_to_micros(duration: timedelta) -> int:
    """Convert a positive duration to microseconds."""
    if duration <= timedelta(0):
        raise ValueError(f"the span of time must be positive, not {duration}")
    return duration // timedelta(microseconds=1)
