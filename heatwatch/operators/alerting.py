"""What alerts are worth: faulty sensors, other alert rules, and the weekly maintenance report.

All of it looks at a measurement's neighbours in its machine's history, which is ordered by
timestamp, then temperature. Measurements are (machine_id, timestamp, temperature) without
NULLs, NaN or repeats.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heatwatch.functions.exact import DEFAULT_THRESHOLD, MEAN_PARTS, is_alert, mean_1dp, mean_parts
from heatwatch.operators.ranking import global_rank

#: A measurement is judged by so many others on each side.
NEIGHBOURS = 5
#: An alert this much above its neighbours is a fault: genuine readings span 30 to 90 degrees.
GENUINE_SPAN = 60.0
#: A temperature holds until the next one, but for an hour at most.
LONGEST_HOLD_S = 3600
WEEK_S = 7 * 86400
#: A machine's history is cut into slots of a day. Most rows then have all their neighbours in their own slot.
SLOT_S = 86400


def in_slots(measured: DataFrame, slot_s: int = SLOT_S) -> DataFrame:
    """Adds ``_slot``, a part of the machine's history, and distributes the rows by it.

    A machine may send a large share of all rows, so none is looked at whole. Measurements
    have no NULLs; with that said here, all uses have the same filters, and Spark shuffles
    the rows once for all of them.
    """
    slotted = measured.withColumn("_slot", F.floor(F.col("timestamp") / slot_s))
    return slotted.where("machine_id is not null and _slot is not null").repartition("machine_id", "_slot")


def with_neighbours(measured: DataFrame, before: int, after: int, slot_s: int = SLOT_S) -> DataFrame:
    """Adds ``before`` and ``after``, the machine's nearest measurements on each side, in order.

    They are structs of ``timestamp`` and ``temperature``, fewer at the ends of the history. Only
    the rows at the edges of the slots are looked up across them, so the result does not
    depend on ``slot_s``. Rows that have a ``_slot`` keep it, and stay distributed by it.
    """
    slotted = measured if "_slot" in measured.columns else in_slots(measured, slot_s)
    row = F.struct("timestamp", "temperature")
    in_slot = Window.partitionBy("machine_id", "_slot").orderBy("timestamp", "temperature")
    none = F.array().cast("array<struct<timestamp:bigint,temperature:float>>")

    def nearest(step: Callable[[Column, int], Column], count: int) -> Column:
        """Neighbours in the same slot, the nearest first."""
        return F.array_compact(F.array(*(step(row, k).over(in_slot) for k in range(1, count + 1)))) if count else none

    last = F.lead("timestamp", before).over(in_slot).isNull() if before else F.lit(False)
    first = F.lag("timestamp", after).over(in_slot).isNull() if after else F.lit(False)
    edges = slotted.select("machine_id", "_slot", row.alias("row"), last.alias("last"), first.alias("first")).where("last or first")
    edges = edges.groupBy("machine_id", "_slot").agg(
        F.sort_array(F.collect_list(F.when(F.col("last"), F.col("row")))).alias("tail"), F.sort_array(F.collect_list(F.when(F.col("first"), F.col("row")))).alias("head")
    )
    slots = Window.partitionBy("machine_id").orderBy("_slot")
    beside = edges.select(
        "machine_id",
        "_slot",
        (F.slice(F.reverse(F.flatten(F.collect_list("tail").over(slots.rowsBetween(-before, -1)))), 1, before) if before else none).alias("_earlier"),
        (F.slice(F.flatten(F.collect_list("head").over(slots.rowsBetween(1, after))), 1, after) if after else none).alias("_later"),
    )
    local = slotted.withColumns({"before": nearest(F.lag, before), "after": nearest(F.lead, after)})
    found = {"before": F.reverse(F.slice(F.concat("before", "_earlier"), 1, before)), "after": F.slice(F.concat("after", "_later"), 1, after)}
    return local.join(beside, ["machine_id", "_slot"]).withColumns(found).select(*measured.columns, "before", "after")


def _hundredths(temperature: Column) -> Column:
    """The exact two-decimal value times 100, a whole number even where it exceeds a BIGINT."""
    return F.round(temperature.cast("double") * 100)


def with_faults(measured: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Adds ``usual``, the median of an alert's neighbours (NULL without any), and ``fault``.

    Only alerts can be faults, so only their neighbours are looked at.
    """
    near = F.array_sort(F.transform(F.concat("before", "after"), lambda x: _hundredths(x["temperature"])))
    near = F.when(is_alert(F.col("temperature"), threshold), near)
    judged = with_neighbours(measured, NEIGHBOURS, NEIGHBOURS).withColumn("_near", near)
    middle = F.expr("get(_near, (size(_near) - 1) div 2) + get(_near, size(_near) div 2)")
    above = 2 * _hundredths(F.col("temperature")) - middle > 200 * GENUINE_SPAN
    fault = is_alert(F.col("temperature"), threshold) & F.coalesce(above, F.lit(False))
    return judged.select(*measured.columns, (middle / 200).alias("usual"), fault.alias("fault"))


def triage(measured: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Every alert with its neighbours' median and whether it is a fault of the sensor."""
    alerts = with_faults(measured, threshold).where(is_alert(F.col("temperature"), threshold))
    return alerts.select("machine_id", "timestamp", "temperature", "usual", "fault")


def backtest_rules(measured: DataFrame, thresholds: range, most_readings: int) -> DataFrame:
    """What alert rules would have sent: one row for each threshold and number of hot readings up to ``most_readings``.

    A rule notifies at the ``min_readings``-th reading in a row above its threshold. Whether a
    measurement is that one depends only on as many measurements before it. One look at
    them serves all rules: the thresholds that notify there are those from the temperature
    before the run up to the lowest one in it.
    """
    low, high = thresholds[0], thresholds[-1]
    hot = with_neighbours(measured, most_readings, 0).where(F.col("temperature") > low)
    run = hot.select("machine_id", "timestamp", F.reverse(F.concat("before", F.array(F.struct("timestamp", "temperature")))).alias("run"))

    def degrees(temperature: Column) -> Column:
        """Whole degrees, rounded up; values beyond all thresholds are cut to just beyond them."""
        return F.ceil(F.least(F.greatest(temperature.cast("double"), F.lit(low - 1.0)), F.lit(high + 1.0))).cast("int")

    def rule(n: Column) -> Column:
        first = F.get("run", n - 1)["timestamp"]
        cooler = F.coalesce(degrees(F.get("run", n)["temperature"]), F.lit(low))
        coolest = degrees(F.array_min(F.transform(F.slice("run", 1, n), lambda x: x["temperature"])))
        return F.struct(n.alias("min_readings"), F.greatest(cooler, F.lit(low)).alias("from"), (coolest - 1).alias("to"), (F.col("timestamp") - first).alias("delay"))

    lengths = F.sequence(F.lit(1), F.least(F.size("run"), F.lit(most_readings)))
    sent = run.select("machine_id", F.explode(F.filter(F.transform(lengths, rule), lambda x: x["from"] <= x["to"])).alias("rule"))
    sent = sent.select("machine_id", F.explode(F.sequence("rule.from", "rule.to")).alias("threshold"), "rule.min_readings", "rule.delay")
    rules = ["threshold", "min_readings"]
    by_machine = sent.groupBy("machine_id", *rules).agg(F.count(F.lit(1)).alias("n"), F.sum("delay").alias("delay"))
    total = by_machine.groupBy(*rules).agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("machines"), F.sum("delay").alias("delay"))
    spark = measured.sparkSession
    every = spark.createDataFrame([(t, n) for t in thresholds for n in range(1, most_readings + 1)], "threshold int, min_readings int")
    counts = [F.coalesce("n", F.lit(0)).alias("notifications"), F.coalesce("machines", F.lit(0)).alias("machines")]
    return every.join(total, rules, "left").select(*rules, *counts, (F.col("delay") / F.col("n")).alias("delay_s"))


def maintenance_report(measured: DataFrame, start: int, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Machines with measurements in the week from ``start``, the longest too hot first.

    ``hot_seconds`` is the time for which a temperature above ``threshold`` held. Faults of
    sensors are left out. Of several temperatures at one time, the highest holds.
    """
    end = start + WEEK_S
    sound = with_faults(in_slots(measured), threshold).where(~F.col("fault"))
    ts, t = F.col("timestamp"), F.col("temperature")
    in_week = (ts >= start) & (ts < end)
    hot = in_week & is_alert(t, threshold)

    def held(since: Column, following: Column) -> Column:
        return F.least(F.coalesce(following, F.lit(end)), since + LONGEST_HOLD_S, F.lit(end)) - since

    # The next row is a hotter one if it has the same time, and the time in between is zero.
    ordered = sound.withColumn("_next", F.lead("timestamp").over(Window.partitionBy("machine_id", "_slot").orderBy("timestamp", "temperature")))
    following = F.col("_next")
    means = {"week": mean_parts(F.when(in_week, t)), "prior": mean_parts(F.when(ts < start, t))}
    slots = ordered.groupBy("machine_id", "_slot").agg(
        F.count_if(in_week).alias("readings"),
        F.sum(F.when(hot & following.isNotNull(), held(ts, following))).alias("hot_seconds"),
        F.max(F.when(in_week, t)).alias("max_temp"),
        *(part.alias(of + name) for of, parts in means.items() for name, part in parts.items()),
        F.min("timestamp").alias("first"),
        F.max(F.when(hot & following.isNull(), ts)).alias("last_hot"),
    )
    # What the last row of a slot holds ends in a later slot.
    later = F.lead("first").over(Window.partitionBy("machine_id").orderBy("_slot"))
    machines = slots.withColumn("last_held", held(F.col("last_hot"), later)).groupBy("machine_id").agg(
        F.sum("readings").alias("readings"),
        (F.coalesce(F.sum("hot_seconds"), F.lit(0)) + F.coalesce(F.sum(F.when(F.col("last_hot").isNotNull(), F.col("last_held"))), F.lit(0))).alias("hot_seconds"),
        F.max("max_temp").alias("max_temp"),
        *(F.sum(of + part).alias(of + part) for of in means for part in MEAN_PARTS),
    )
    averages = [mean_1dp(*(F.col(of + part) for part in ("_cents", "_finite", "_blocks"))).alias(name) for of, name in (("week", "avg_temp"), ("prior", "prior_avg"))]
    ranked = global_rank(machines.where("readings > 0").select("machine_id", "readings", "hot_seconds", "max_temp", *averages), [F.desc("hot_seconds"), F.asc("machine_id")])
    return ranked.select(F.col("rank").cast("bigint").alias("rank"), "machine_id", "readings", "hot_seconds", "max_temp", "avg_temp", "prior_avg")
