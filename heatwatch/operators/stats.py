"""Grouped statistics over readings.

All aggregates here are algebraic (count, exact sums, min, max, max of a struct)
or mergeable sketches, so Spark computes them partially before the shuffle: a machine
that sends a large share of all readings still contributes one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatwatch.functions.calendar import bucket_start, event_date
from heatwatch.functions.exact import (
    DEFAULT_THRESHOLD,
    finite,
    is_alert,
    is_finite,
    mean_of_parts,
    mean_parts,
    named,
    percent_2dp,
    rounded,
)
from heatwatch.functions.ids import machine_type
from heatwatch.operators.readings import latest_of


def _temperature_aggs(threshold: float = DEFAULT_THRESHOLD, with_alerts: bool = True):
    t = F.col("temperature")
    aggs = [
        F.count(F.lit(1)).alias("readings"),
        *named(mean_parts(t)),
        F.max(finite(t)).alias("_max"),
        F.min(finite(t)).alias("_min"),
    ]
    if with_alerts:
        aggs.append(F.count_if(is_alert(F.col("temperature"), threshold)).alias("alerts"))
    return aggs


def machine_stats(readings: DataFrame) -> DataFrame:
    """Per machine: readings, mean and maximum of exact values, and the last reading.

    ``readings`` must be complete (no NULL field). The last reading has the greatest
    timestamp, ties to the higher temperature, NaN highest.
    """
    agg = readings.groupBy("machine_id").agg(
        *_temperature_aggs(with_alerts=False), latest_of(F.col("timestamp"), F.col("temperature")).alias("_last")
    )
    return agg.select(
        "machine_id",
        "readings",
        mean_of_parts().alias("mean_temp"),
        rounded(F.col("_max"), 2).alias("max_temp"),
        F.col("_last.temperature").alias("last_temp"),
        F.col("_last.ts").alias("last_ts"),
    )


def daily_machine_stats(readings: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Per machine and UTC event date: readings, alerts, mean, maximum, last temperature."""
    day = readings.withColumn("date", event_date(F.col("timestamp")))
    agg = day.groupBy("machine_id", "date").agg(
        *_temperature_aggs(threshold), latest_of(F.col("timestamp"), F.col("temperature")).alias("_last")
    )
    return agg.select(
        "machine_id",
        "date",
        "readings",
        "alerts",
        mean_of_parts().alias("avg_temp"),
        rounded(F.col("_max"), 2).alias("max_temp"),
        F.col("_last.temperature").alias("last_temp"),
    )


def hourly_machine_rollup(readings: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Per machine and UTC hour: readings, alerts, mean, minimum and maximum."""
    hourly = readings.withColumn("hour_start", bucket_start(F.col("timestamp"), 3600))
    agg = hourly.groupBy("machine_id", "hour_start").agg(*_temperature_aggs(threshold))
    return agg.select(
        "machine_id",
        "hour_start",
        "readings",
        "alerts",
        mean_of_parts().alias("avg_temp"),
        rounded(F.col("_min"), 2).alias("min_temp"),
        rounded(F.col("_max"), 2).alias("max_temp"),
    )


def machine_type_daily_trend(readings: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Per UTC event date and machine type: readings, alerts and mean temperature."""
    typed = readings.select(
        event_date(F.col("timestamp")).alias("date"), machine_type(F.col("machine_id")).alias("machine_type"), "temperature"
    )
    agg = typed.groupBy("date", "machine_type").agg(*_temperature_aggs(threshold))
    return agg.select("date", "machine_type", "readings", "alerts", mean_of_parts().alias("avg_temp"))


def daily_means(readings: DataFrame) -> DataFrame:
    """Fleet mean per UTC event date: ``date``, ``readings``, ``avg_temp``."""
    day = readings.withColumn("date", event_date(F.col("timestamp")))
    agg = day.groupBy("date").agg(*_temperature_aggs(with_alerts=False))
    return agg.select("date", "readings", mean_of_parts().alias("avg_temp"))


def partition_stats(archive: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Per stored (year, month, day) partition, the all-NULL one included."""
    incomplete = F.col("timestamp").isNull() | F.col("machine_id").isNull() | F.col("temperature").isNull()
    return archive.groupBy("year", "month", "day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(incomplete).alias("incomplete"),
        F.count_distinct(F.col("machine_id")).alias("machines"),
        F.min("timestamp").alias("min_ts"),
        F.max("timestamp").alias("max_ts"),
        F.count_if(is_alert(F.col("temperature"), threshold)).alias("alerts"),
    )


def share(counts: DataFrame, count_col: str = "alerts") -> DataFrame:
    """Add ``percent``: each row's share of the column total, half up to two decimals.

    The total is a scalar subquery over the (already aggregated) counts, evaluated once
    and inlined as a value: no single-task window and no driver round trip.
    """
    total = counts.select(F.sum(count_col)).scalar()
    return counts.withColumn("percent", percent_2dp(F.col(count_col), total))


def alert_share(alerts: DataFrame, key: str = "machine_id") -> DataFrame:
    """Alert count and percent of all alerts per key (exact strings; no normalisation)."""
    if key == "machine_type":
        alerts = alerts.withColumn("machine_type", machine_type(F.col("machine_id")))
    counts = alerts.groupBy(key).agg(F.count(F.lit(1)).alias("alerts"))
    return share(counts)


def alert_share_daily(alerts: DataFrame) -> DataFrame:
    """Per UTC event date and machine: alert count and share of that date's alerts."""
    counts = alerts.groupBy(event_date(F.col("timestamp")).alias("date"), "machine_id").agg(
        F.count(F.lit(1)).alias("alerts")
    )
    # One row per date: joined back by date; Spark broadcasts it when its measured size
    # is below the broadcast threshold and shuffles otherwise.
    totals = counts.groupBy("date").agg(F.sum("alerts").alias("_day_total"))
    return counts.join(totals, "date").select(
        "date", "machine_id", "alerts", percent_2dp(F.col("alerts"), F.col("_day_total")).alias("percent")
    )


def approx_active_machines(readings: DataFrame, rsd: float = 0.01, exact_below: int = 100) -> DataFrame:
    """Distinct reporting machines per UTC event date, estimated with HyperLogLog++.

    Dates whose estimate is small are recounted exactly (the distinct set of a small day
    is small by definition), so an estimate below ``exact_below`` is the true count. The
    recount keeps only (date, machine) pairs of those dates, so it shuffles little.
    """
    day = readings.select(event_date(F.col("timestamp")).alias("date"), "machine_id")
    est = day.groupBy("date").agg(F.approx_count_distinct("machine_id", rsd).alias("_est"))
    # Any date whose true count is below exact_below has an estimate below this margin.
    margin = int(exact_below * (1 + 10 * rsd)) + 10
    small = est.where(F.col("_est") < margin).select("date")
    exact = (
        day.join(F.broadcast(small), "date", "left_semi")
        .groupBy("date")
        .agg(F.count_distinct("machine_id").alias("_exact"))
    )
    return est.join(exact, "date", "left").select(
        "date", F.coalesce(F.col("_exact"), F.col("_est")).cast("double").alias("machines_est")
    )


def approx_quantiles(readings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per machine: count and approximate 50th, 95th and 99th percentile temperature.

    Uses Spark's mergeable quantile sketch (partial aggregation per task), with a rank
    error of at most ``n / accuracy``. Only finite temperatures count.
    """
    agg = readings.where(is_finite(F.col("temperature"))).groupBy("machine_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.percentile_approx("temperature", [0.5, 0.95, 0.99], accuracy).alias("_q"),
    )
    return agg.select(
        "machine_id",
        "readings",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p95"),
        F.col("_q")[2].alias("p99"),
    )
