"""Row-level selections over readings: completeness, ranges, alerts, bands."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heatwatch.functions.bands import CURVE_STEPS, GAUGE_STEPS, band
from heatwatch.functions.calendar import in_epoch_range
from heatwatch.functions.exact import DEFAULT_THRESHOLD, is_alert


def complete(readings: DataFrame, calendar_range: bool = False) -> DataFrame:
    """Readings with all three fields present (optionally with a calendar timestamp)."""
    cond = F.col("timestamp").isNotNull() & F.col("machine_id").isNotNull() & F.col("temperature").isNotNull()
    if calendar_range:
        cond = cond & in_epoch_range(F.col("timestamp"))
    return readings.where(cond)


def alerts(readings: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Readings strictly above ``threshold`` (compared as FLOAT; NaN passes, NULL does not).

    No debounce and no de-duplication: every hot reading is an alert.
    """
    return readings.where(is_alert(F.col("temperature"), threshold))


def in_range(readings: DataFrame, start: int, end: int) -> DataFrame:
    """Readings with ``start <= timestamp <= end``; NULL timestamps never match."""
    return readings.where(F.col("timestamp").between(F.lit(start), F.lit(end)))


def with_bands(readings: DataFrame) -> DataFrame:
    """Add the curve and gauge colour of each reading's temperature."""
    t = F.col("temperature")
    return readings.withColumn("curve_band", band(t, CURVE_STEPS)).withColumn("gauge_band", band(t, GAUGE_STEPS))


def latest_of(ts: Column, temperature: Column) -> Column:
    """Aggregate: the latest (timestamp, temperature) pair.

    Greatest timestamp; among equal timestamps the higher temperature, NaN highest. It is
    an ordinary ``max`` of a struct, so it aggregates partially on the map side and gives
    the same answer for any arrival order or partitioning.
    """
    return F.max(F.struct(ts.alias("ts"), temperature.alias("temperature")))


def latest_alert_code(ts: Column, temperature: Column, threshold: float = DEFAULT_THRESHOLD) -> Column:
    """Aggregate: encodes whether the latest reading is an alert, as ``max(2 * ts + alert)``.

    The latest reading has the greatest timestamp and, among equal timestamps, the
    highest temperature (NaN highest). Being an alert only grows with temperature, so
    the latest reading alerts exactly when some reading at the greatest timestamp does,
    which is what the maximum of ``2 * ts + alert`` records. Unlike a maximum over a
    struct it is a fixed-width value, so Spark uses a hash aggregate. Timestamps must lie
    within +-2**62 (every caller restricts them to a calendar range first).
    """
    return F.max(ts * F.lit(2) + is_alert(temperature, threshold).cast("bigint"))


def latest_is_alert(code: Column) -> Column:
    """Decode :func:`latest_alert_code`."""
    return F.pmod(code, F.lit(2)) == F.lit(1)
