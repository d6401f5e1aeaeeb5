"""Groups machines by how their temperature runs over the day."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatwatch.session import shared_dir

HOURS = 24
#: K-means ends in a different grouping for each start; the best of so many is taken.
STARTS = 8


def daily_profiles(measured: DataFrame) -> DataFrame:
    """``machine_id`` and ``profile``: the median temperature of each UTC hour of the day.

    An hour without measurements has the median of all the machine's measurements, which is
    taken only for machines with such an hour. Measurements are counted by temperature before
    they are shuffled, as ``percentile`` does, so a machine with very many is no hot spot.
    """
    shared_dir(measured.sparkSession)
    hour = F.floor(F.col("timestamp") % 86400 / 3600).cast("int").alias("hour")
    median = F.percentile(F.col("temperature").cast("double"), F.lit(0.5))
    medians = measured.groupBy("machine_id", hour).agg(median.alias("median"))
    by_hour = medians.groupBy("machine_id").agg(F.map_from_entries(F.collect_list(F.struct("hour", "median"))).alias("by_hour")).checkpoint()
    gaps = by_hour.where(F.size("by_hour") < HOURS).select("machine_id")
    overall = measured.join(F.broadcast(gaps), "machine_id").groupBy("machine_id").agg(median.alias("overall"))
    hours = F.sequence(F.lit(0), F.lit(HOURS - 1))
    profile = F.transform(hours, lambda h: F.coalesce(F.try_element_at("by_hour", h), F.col("overall")))
    return by_hour.join(overall, "machine_id", "left").select("machine_id", profile.alias("profile"))


def machine_groups(measured: DataFrame, groups: int = 8) -> DataFrame:
    """Each machine's ``group_no``, from 1, and the ``distance`` of its profile to the mean of its group.

    With fewer different profiles than ``groups``, each different profile is a group.
    """
    shared_dir(measured.sparkSession)
    points = daily_profiles(measured).withColumn("features", array_to_vector("profile")).checkpoint()
    # No more than the wanted number of different profiles is looked at to tell whether there are so many.
    different = points.select("profile").distinct().limit(groups).collect()
    if len(different) < groups or groups == 1:
        numbers = F.array_position(F.array(*(F.array(*map(F.lit, r.profile)) for r in different)), F.col("profile")) if len(different) > 1 else F.lit(1)
        found = points.withColumn("group_no", numbers.cast("int"))
    else:
        runs = [KMeans(k=groups, seed=seed, tol=0.0, maxIter=200, initSteps=5).fit(points) for seed in range(STARTS)]
        best = max(runs, key=lambda run: (sum(size > 0 for size in run.summary.clusterSizes), -run.summary.trainingCost))
        found = best.transform(points).withColumn("group_no", F.col("prediction") + 1)
    means = [F.avg(F.get("profile", F.lit(h))) for h in range(HOURS)]
    centres = found.groupBy("group_no").agg(F.array(*means).alias("centre"))
    squares = F.zip_with("profile", "centre", lambda a, b: (a - b) * (a - b))
    distance = F.sqrt(F.aggregate(squares, F.lit(0.0), lambda total, x: total + x))
    return found.join(F.broadcast(centres), "group_no").select("machine_id", "group_no", distance.alias("distance"))
