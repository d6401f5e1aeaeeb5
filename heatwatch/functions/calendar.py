"""Event-time helpers: epoch seconds to calendar columns, buckets and dates (UTC)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Epoch seconds that map to a calendar instant: 1970-01-01T00:00:00 .. 9999-12-31T23:59:59.
# Millisecond or nanosecond values and negative ones fall outside and get no calendar.
MIN_EPOCH = 0
MAX_EPOCH = 253402300799

SECONDS_PER_DAY = 86400


def in_epoch_range(ts: Column) -> Column:
    return ts.between(MIN_EPOCH, MAX_EPOCH)


def event_time(ts: Column) -> Column:
    """``timestamp_seconds`` guarded against values it cannot (or should not) represent."""
    return F.when(in_epoch_range(ts), F.timestamp_seconds(ts))


def event_date(ts: Column) -> Column:
    """UTC calendar date of an epoch second (NULL outside the calendar range)."""
    return F.when(in_epoch_range(ts), F.date_from_unix_date(F.floor(ts / SECONDS_PER_DAY).cast("int")))


def with_calendar(readings: DataFrame) -> DataFrame:
    """Add ``date`` (TIMESTAMP, keeps the time of day) and ``year``, ``month``, ``day``.

    Event time decides the day, not arrival time. All four are NULL when ``timestamp``
    is NULL or outside the calendar range.
    """
    date = event_time(F.col("timestamp"))
    return readings.withColumn("date", date).select(
        *readings.columns,
        "date",
        F.year("date").alias("year"),
        F.month("date").alias("month"),
        F.dayofmonth("date").alias("day"),
    )


def bucket_start(ts: Column, step_s: int) -> Column:
    """Start (epoch seconds) of the epoch-aligned bucket of ``step_s`` seconds."""
    return F.floor(ts / F.lit(step_s)).cast("bigint") * F.lit(step_s)


def in_whole_seconds(ts: Column) -> Column:
    """A time in seconds, or in milli-, micro- or nanoseconds if it lies beyond the calendar."""
    units = [F.call_function("div", ts, F.lit(1000**k).cast("bigint")) for k in range(4)]
    return F.coalesce(*(F.when(unit <= MAX_EPOCH, unit) for unit in units))


def utc_iso_seconds(epoch_s: Column) -> Column:
    """Epoch seconds as ``yyyy-MM-ddTHH:mm:ss`` in UTC."""
    return F.date_format(F.timestamp_seconds(epoch_s), "yyyy-MM-dd'T'HH:mm:ss")


# Ways an instant is rendered in answers: epoch seconds, ISO-8601 seconds in UTC,
# calendar date, epoch milliseconds.
TIME_STYLES = ("epoch_s", "iso", "date", "epoch_ms")


def format_time(epoch_s: Column, style: str) -> Column:
    """Render epoch seconds in one of :data:`TIME_STYLES`; any other style is an error."""
    if style == "epoch_s":
        return epoch_s.cast("bigint")
    if style == "iso":
        return utc_iso_seconds(epoch_s)
    if style == "date":
        return F.date_format(F.timestamp_seconds(epoch_s), "yyyy-MM-dd")
    if style == "epoch_ms":
        return (epoch_s.cast("bigint") * F.lit(1000)).cast("bigint")
    raise ValueError(f"unknown time style {style!r}; expected one of {', '.join(TIME_STYLES)}")
