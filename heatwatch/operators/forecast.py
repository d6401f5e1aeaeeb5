"""Forecasts of machines' temperatures from their daily pattern."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The fleet's pattern counts like so many readings of the machine's own in each hour of the day.
FLEET_WEIGHT = 10


def daily_patterns(readings: DataFrame) -> DataFrame:
    """``machine_id``, ``hour_of_day`` (0 to 23, UTC) and ``predicted``, its usual temperature.

    ``readings`` are complete, with finite temperatures. Medians keep hot spells and faulty
    sensors from shifting the pattern. Machines differ in level more than in pattern: where a
    machine has few readings for an hour of the day, the fleet's difference for that hour decides.
    """
    hour = F.pmod(F.floor(F.col("timestamp") / 3600), F.lit(24)).alias("hour_of_day")
    usual = F.percentile_approx(F.col("temperature").cast("double"), 0.5, 1000).alias("usual")
    own = readings.groupBy("machine_id", hour).agg(usual, F.count(F.lit(1)).alias("n"))
    # From here on, a machine has at most 24 rows.
    levels = own.groupBy("machine_id").agg(
        (F.sum(F.col("usual") * F.col("n")) / F.sum("n")).alias("level"),
        F.map_from_entries(F.collect_list(F.struct("hour_of_day", F.struct("usual", "n")))).alias("hours"),
    )
    each = levels.select("machine_id", "level", F.explode(F.sequence(*(F.lit(h).cast("bigint") for h in (0, 23)))).alias("hour_of_day"), "hours")
    seen = F.try_element_at("hours", F.col("hour_of_day"))
    each = each.select("machine_id", "level", "hour_of_day", (seen["usual"] - F.col("level")).alias("above"), F.coalesce(seen["n"], F.lit(0)).alias("n"))
    fleet = each.groupBy("hour_of_day").agg(F.coalesce(F.percentile_approx("above", 0.5, 1000), F.lit(0.0)).alias("fleet_above"))
    above = (F.coalesce("above", F.lit(0.0)) * F.col("n") + F.col("fleet_above") * FLEET_WEIGHT) / (F.col("n") + FLEET_WEIGHT)
    return each.join(F.broadcast(fleet), "hour_of_day").select("machine_id", "hour_of_day", (F.col("level") + above).alias("predicted"))


def hourly_forecast(readings: DataFrame, first_hour: int, hours: int) -> DataFrame:
    """``machine_id``, ``hour_ts`` and ``predicted`` for each of ``hours`` hours from ``first_hour`` (epoch seconds)."""
    following = F.explode(F.sequence(F.lit(0), F.lit(hours - 1))).alias("k")
    coming = readings.sparkSession.range(1).select(following).select((F.lit(first_hour) + 3600 * F.col("k")).cast("bigint").alias("hour_ts"))
    coming = coming.withColumn("hour_of_day", F.floor(F.col("hour_ts") / 3600) % 24)
    return daily_patterns(readings).join(F.broadcast(coming), "hour_of_day").select("machine_id", "hour_ts", "predicted")
