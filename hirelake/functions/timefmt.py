"""Time helpers: UTC days, ages and durations as column expressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_instant(value) -> Column:
    """A timestamp Column from a Column, datetime or ISO text (UTC)."""
    if isinstance(value, Column):
        return value
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        return F.lit(value)
    return F.to_timestamp(F.lit(str(value)))


def utc_day(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def utc_hour(ts: Column) -> Column:
    """A timestamp cut to the hour in UTC, whatever the session's time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)


def seconds_between(start: Column, end: Column) -> Column:
    """end - start in seconds as a double (microsecond precision)."""
    return (F.unix_micros(end) - F.unix_micros(start)).cast("double") / 1e6


def age_text(ts: Column, as_of: Column) -> Column:
    """Age as '42s ago', '5m ago', '3h ago' or '2d ago'; seconds truncated toward zero.

    A future time gives a negative second count, shown as seconds.
    """
    s = ((F.unix_micros(as_of) - F.unix_micros(ts)) / F.lit(1000000)).cast("bigint")
    return (
        F.when(ts.isNull(), F.lit("-"))
        .when(s < 60, F.concat(s.cast("string"), F.lit("s ago")))
        .when(s < 3600, F.concat((s / 60).cast("bigint").cast("string"), F.lit("m ago")))
        .when(s < 86400, F.concat((s / 3600).cast("bigint").cast("string"), F.lit("h ago")))
        .otherwise(F.concat((s / 86400).cast("bigint").cast("string"), F.lit("d ago")))
    )
