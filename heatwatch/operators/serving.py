"""Answers of the monitoring API and dashboard panels, computed from real readings.

Every function takes readings (complete unless stated) and explicit parameters; the
clock is always an argument (``as_of`` in epoch seconds), never the wall clock.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from heatwatch.functions.bands import ALERT_STEPS, GAUGE_STEPS, band
from heatwatch.functions.calendar import SECONDS_PER_DAY, event_date, utc_iso_seconds
from heatwatch.functions.exact import DEFAULT_THRESHOLD, added_parts, finite, is_alert, mean_of_parts, mean_parts, mean_temperature, named, rounded
from heatwatch.operators.ranking import global_rank
from heatwatch.operators.readings import alerts as alert_filter
from heatwatch.operators.readings import in_range, latest_alert_code, latest_is_alert, latest_of

# Page size rules of the alert list: the default limit and the hard cap.
ALERT_LIMIT_DEFAULT = 100
ALERT_LIMIT_CAP = 20
TREND_DAYS_DEFAULT = 7
SNAPSHOT_LOOKBACK_S = 3600


def check_int(name: str, value) -> int:
    """Integer arguments are validated like the API does: anything else is an error."""
    if isinstance(value, bool) or not isinstance(value, int):
        raise ValueError(f"{name} must be an integer, got {value!r}")
    return value


def alert_rows(limit: int) -> int:
    """Rows an alert page returns for a requested ``limit``."""
    return max(0, min(check_int("limit", limit), ALERT_LIMIT_CAP))


def alert_order():
    """Newest first, then machine id (binary order), then hotter first."""
    return [F.col("timestamp").desc(), F.col("machine_id").asc(), F.col("temperature").desc()]


def recent_alerts(readings: DataFrame, as_of: int, limit: int = ALERT_LIMIT_DEFAULT, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """The newest alerts at ``as_of``: ``rank``, reading fields and ``count``.

    ``orderBy`` directly followed by ``limit`` plans as a top-k (TakeOrderedAndProject):
    each task keeps at most ``n`` rows, so nothing near the data size is sorted or moved.
    """
    n = alert_rows(limit)
    hot = alert_filter(readings, threshold).where(F.col("timestamp") <= F.lit(as_of))
    top = hot.select("timestamp", "machine_id", "temperature").orderBy(*alert_order()).limit(n)
    # The page holds at most ALERT_LIMIT_CAP rows, so numbering it in one task is bounded.
    w = Window.orderBy(*alert_order())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "timestamp",
        "machine_id",
        "temperature",
        F.count(F.lit(1)).over(Window.partitionBy()).cast("int").alias("count"),
    )


def latest_per_machine(readings: DataFrame) -> DataFrame:
    """Each machine's latest reading: ``machine_id``, ``ts``, ``temperature``."""
    agg = readings.groupBy("machine_id").agg(latest_of(F.col("timestamp"), F.col("temperature")).alias("_l"))
    return agg.select("machine_id", F.col("_l.ts").alias("ts"), F.col("_l.temperature").alias("temperature"))


def critical_machines(readings: DataFrame, start: int, end: int, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Machines whose latest reading in the range is above the threshold, hottest first.

    Ranked over one row per critical machine, without gathering them into one task.
    """
    latest = latest_per_machine(in_range(readings, start, end))
    hot = latest.where(is_alert(F.col("temperature"), threshold))
    ranked = global_rank(hot, [F.col("temperature").desc(), F.col("machine_id").asc()])
    shown = ranked.select("rank", "machine_id", "temperature", band(F.col("temperature"), GAUGE_STEPS).alias("band"))
    return shown.orderBy("rank")  # the join inside the ranking loses the order


def alert_count_panel(readings: DataFrame, start: int, end: int, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """One row: alerts in the range and their load band (green, yellow from 5, red from 10)."""
    n = alert_filter(in_range(readings, start, end), threshold).agg(F.count(F.lit(1)).alias("alerts"))
    return n.select("alerts", band(F.col("alerts"), ALERT_STEPS, as_float_compare=False).alias("band"))


def snapshot_parts(readings: DataFrame, threshold: float = DEFAULT_THRESHOLD, keys=()) -> DataFrame:
    """Per ``keys`` group: alerts, parts of the mean, maximum and the sorted critical ids.

    Two aggregation levels: per (keys, machine) first, whose rows carry whether each
    machine's latest reading alerts and its partial sums, then per keys. The id list
    therefore grows with the number of machines, not with the number of readings.
    Both levels are fixed-width hash aggregates. ``readings`` lie in a time window.
    """
    per_machine = readings.groupBy(*keys, "machine_id").agg(
        F.count_if(is_alert(F.col("temperature"), threshold)).alias("_alerts"),
        *named(mean_parts(F.col("temperature"))),
        F.max(finite(F.col("temperature"))).alias("_max"),
        latest_alert_code(F.col("timestamp"), F.col("temperature"), threshold).alias("_l"),
    )
    crit = latest_is_alert(F.col("_l"))
    return per_machine.groupBy(*keys).agg(
        F.sum("_alerts").alias("total_alerts"),
        *added_parts(),
        F.max("_max").alias("_max"),
        F.sort_array(F.collect_list(F.when(crit, F.col("machine_id")))).alias("machines_critical"),
    )


def snapshot_columns():
    return [
        F.coalesce(F.col("total_alerts"), F.lit(0)).cast("bigint").alias("total_alerts"),
        F.coalesce(F.col("machines_critical"), F.array().cast("array<string>")).alias("machines_critical"),
        mean_of_parts().alias("avg_temperature"),
        rounded(F.col("_max"), 1).alias("max_temperature"),
    ]


def fleet_snapshot(readings: DataFrame, as_of: int, lookback_s: int = SNAPSHOT_LOOKBACK_S, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """One row: alert count, critical machines, mean and maximum over the look-back."""
    window = in_range(readings, as_of - lookback_s, as_of)
    parts = snapshot_parts(window, threshold)
    # A global aggregate always yields one row, so an empty hour gives 0, [], NULL, NULL.
    return parts.select(*snapshot_columns(), utc_iso_seconds(F.lit(as_of)).alias("timestamp"))


def snapshot_history(spark: SparkSession, readings: DataFrame, as_ofs: list[int] | tuple[int, int, int], lookback_s: int = SNAPSHOT_LOOKBACK_S, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Snapshots at evenly spaced instants ``(first, step, count)``.

    Each reading is assigned to the (at most ``lookback_s // step + 1``) snapshots whose
    window contains it, then all snapshots aggregate in one pass. Instants without
    readings still get a row from the generated calendar.
    """
    first, step, count = as_ofs
    # Snapshot k covers [first + k*step - lookback_s, first + k*step].
    k_lo = F.ceil((F.col("timestamp") - F.lit(first)) / F.lit(step)).cast("bigint")
    k_hi = F.floor((F.col("timestamp") - F.lit(first - lookback_s)) / F.lit(step)).cast("bigint")
    spread = lookback_s // step + 1
    tagged = (
        readings.where(F.col("timestamp").between(first - lookback_s, first + step * (count - 1)))
        .withColumn("k", F.explode(F.sequence(k_lo, k_lo + F.lit(spread - 1))))
        .where((F.col("k") <= k_hi) & F.col("k").between(0, count - 1))
    )
    parts = snapshot_parts(tagged, threshold, keys=("k",))
    grid = spark.range(count).select(F.col("id").alias("k"))
    return grid.join(parts, "k", "left").select(
        (F.lit(first) + F.col("k") * F.lit(step)).cast("bigint").alias("as_of"),
        *snapshot_columns()[:2],
        F.size(F.coalesce(F.col("machines_critical"), F.array())).cast("int").alias("critical_count"),
        *snapshot_columns()[2:],
    )


def trend_days(days: int) -> int:
    return max(0, check_int("days", days))


def daily_trend(spark: SparkSession, readings: DataFrame, as_of: int, days: int = TREND_DAYS_DEFAULT) -> DataFrame:
    """Fleet mean per day for the ``days`` UTC dates ending at ``as_of``'s date.

    Exactly ``days`` rows (none for ``days <= 0``), newest first with ``rank`` from 1;
    a date without readings keeps its row with a NULL mean. The calendar begins with year 1.
    """
    last = dt.datetime.fromtimestamp(as_of, dt.timezone.utc).date()
    n = min(trend_days(days), last.toordinal())
    first = last - dt.timedelta(days=max(n - 1, 0))
    seen = readings.where(F.col("timestamp") <= F.lit(as_of)).where(
        F.col("timestamp").between(
            int(dt.datetime(first.year, first.month, first.day, tzinfo=dt.timezone.utc).timestamp()),
            int(dt.datetime(last.year, last.month, last.day, tzinfo=dt.timezone.utc).timestamp()) + SECONDS_PER_DAY - 1,
        )
    )
    means = daily_means_of(seen)
    cal = spark.range(n).select(
        (F.col("id") + 1).cast("int").alias("rank"), F.date_sub(F.lit(last), F.col("id").cast("int")).alias("d")
    )
    return cal.join(means, cal.d == means.date, "left").select(
        "rank", F.date_format("d", "yyyy-MM-dd").alias("date"), "avg_temp"
    ).orderBy("rank")


def daily_means_of(readings: DataFrame) -> DataFrame:
    return readings.groupBy(event_date(F.col("timestamp")).alias("date")).agg(mean_temperature(F.col("temperature")).alias("avg_temp"))


def history_panel(spark: SparkSession, readings: DataFrame, last_day: dt.date, days: int = 7) -> DataFrame:
    """Daily means of the ``days`` dates ending ``last_day``, plus their unweighted mean."""
    first = last_day - dt.timedelta(days=days - 1)
    lo = int(dt.datetime(first.year, first.month, first.day, tzinfo=dt.timezone.utc).timestamp())
    hi = int(dt.datetime(last_day.year, last_day.month, last_day.day, tzinfo=dt.timezone.utc).timestamp()) + SECONDS_PER_DAY - 1
    means = daily_means_of(readings.where(F.col("timestamp").between(lo, hi)))
    cal = spark.range(days).select(F.date_add(F.lit(first), F.col("id").cast("int")).alias("date"))
    trend = cal.join(means, "date", "left")
    return trend.select("date", "avg_temp", trend_mean(trend).scalar().alias("period_mean"))


def trend_mean(trend: DataFrame) -> DataFrame:
    """One row: the mean of a trend's non-NULL daily means (each day weighs the same),
    rounded half up to one decimal."""
    return trend.agg(mean_temperature(F.col("avg_temp")).alias("period_mean"))
