"""UTC date and hour truncation, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_HOUR_SECONDS = 3600
_DAY_SECONDS = 24 * _HOUR_SECONDS


def utc_date(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _DAY_SECONDS).cast("int")
    )


def utc_hour_start(timestamp: Column | str) -> Column:
    return F.timestamp_seconds(
        F.floor(F.unix_seconds(timestamp) / _HOUR_SECONDS) * _HOUR_SECONDS
    )
