"""The machines behind the readings: when they fell silent, and which ids they send."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heatwatch.functions.calendar import in_epoch_range
from heatwatch.functions.ids import clean_id, machine_type


def silent_periods(readings: DataFrame, as_of: int, silence_s: int = 3600) -> DataFrame:
    """Per machine, each time without readings for more than ``silence_s`` seconds.

    ``next_ts`` is NULL while the machine is still silent at ``as_of``. Such a period never
    lies within one time slot of ``silence_s``, so the first and last reading of each slot
    are enough: a busy machine's readings are reduced to them before the shuffle.
    """
    seen = readings.where(F.col("timestamp").between(0, as_of))
    slots = seen.groupBy("machine_id", F.floor(F.col("timestamp") / max(1, silence_s)).alias("slot")).agg(
        F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts")
    )
    following = F.lead("first_ts").over(Window.partitionBy("machine_id").orderBy("slot"))
    periods = slots.select("machine_id", "last_ts", following.alias("next_ts"))
    periods = periods.withColumn("silent_s", F.coalesce("next_ts", F.lit(as_of).cast("bigint")) - F.col("last_ts"))
    return periods.where(F.col("silent_s") > silence_s)


def machine_registry(readings: DataFrame) -> DataFrame:
    """One row per machine, joining the spellings of its id.

    Spaces, control and invisible characters, case (a to z) and hyphens instead of
    underscores make no difference. Readings are counted per spelling first, so the second
    grouping sees one row for each of them.
    """
    known = F.when(in_epoch_range(F.col("timestamp")), F.col("timestamp"))
    spelled = readings.where(F.col("machine_id").isNotNull()).groupBy("machine_id").agg(
        F.count(F.lit(1)).alias("readings"), F.min(known).alias("first_ts"), F.max(known).alias("last_ts")
    )
    machines = spelled.withColumn("clean", clean_id(F.col("machine_id"))).where("clean <> ''").groupBy("clean").agg(
        F.sort_array(F.collect_list("machine_id")).alias("spellings"),
        F.sum("readings").alias("readings"), F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"),
    )
    return machines.select(F.col("clean").alias("machine_id"), machine_type(F.col("clean")).alias("machine_type"), "spellings", "readings", "first_ts", "last_ts")
