"""Conversions for UTC wall-clock timestamps that are independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a ``TIMESTAMP_NTZ`` literal."""
    return F.expr(f"TIMESTAMP_NTZ '{timestamp.isoformat(sep=' ')}'")


def to_epoch_seconds(timestamp: datetime) -> int:
    """Convert a UTC wall-clock timestamp to epoch seconds."""
    return int(timestamp.replace(tzinfo=UTC).timestamp())


def epoch_micros(column: str) -> Column:
    """Convert a ``TIMESTAMP_NTZ`` column to epoch microseconds."""
    return F.expr(
        f"(`{column}` - TIMESTAMP_NTZ '1970-01-01 00:00:00') DIV INTERVAL '0.000001' SECOND"
    )


def utc_day(epoch_seconds: str) -> Column:
    """Convert a column of epoch seconds to a UTC date."""
    return F.date_from_unix_date(
        F.floor(F.col(epoch_seconds) / SECONDS_PER_DAY).cast("int")
    )


def hour_start(column: str) -> Column:
    return F.expr(
        f"CAST(CAST(`{column}` AS DATE) AS TIMESTAMP_NTZ) + make_dt_interval(0, hour(`{column}`))"
    )
