"""Jobs on the clean history, against SQL and the laws they keep."""

import itertools
import os
import re

import pytest
from pyspark.sql import functions as F

from heatwatch.operators import alerting
from heatwatch.operators.alerting import with_neighbours
from heatwatch.operators.grouping import daily_profiles, machine_groups
from heatwatch.plans import maintenance
from heatwatch.session import fresh_dir
from heatwatch.sources.tables import all_readings

MEASURED = "machine_id string, timestamp bigint, temperature float"


def test_no_reading_is_lost(spark, data_root):
    folder, path = os.path.join(data_root, "odd"), fresh_dir(spark, "clean")
    copies = maintenance.clean_readings(spark, folder, path).agg(F.sum("copies")).first()[0]
    rejected = spark.read.parquet(f"{path}/source/rejected=true")
    assert copies + rejected.count() == all_readings(spark, folder).count()
    assert rejected.exceptAll(all_readings(spark, folder)).isEmpty()
    assert not spark.read.parquet(f"{path}/clean").where("day = 1").isEmpty()


@pytest.mark.parametrize("slot_s", [1, 7, 100, 10_000])
def test_neighbours_across_slots(spark, slot_s):
    times = [0, 1, 1, 2, 8, 9, 50, 51, 52, 53, 54, 400, 401, 5000]
    rows = [("A", ts, float(k)) for k, ts in enumerate(times)] + [("B", 3, 1.0)]
    got = {r.temperature: r for r in with_neighbours(spark.createDataFrame(rows, MEASURED), 3, 2, slot_s).where("machine_id = 'A'").collect()}
    for k in range(len(times)):
        assert [x.temperature for x in got[k].before] == list(range(max(0, k - 3), k))
        assert [x.temperature for x in got[k].after] == list(range(k + 1, min(len(times), k + 3)))


def _distance(a, b):
    return sum((x - y) ** 2 for x, y in zip(a, b)) ** 0.5


def test_groups_keep_their_laws(spark, data_root):
    measured = maintenance.clean_readings(spark, os.path.join(data_root, "sf0.01"))
    profiles = {r.machine_id: r.profile for r in daily_profiles(measured).collect()}
    rows = machine_groups(measured).collect()
    assert len(rows) == len(profiles) and {r.group_no for r in rows} == set(range(1, 9))
    members = {g: [profiles[r.machine_id] for r in own] for g, own in itertools.groupby(sorted(rows, key=lambda r: r.group_no), lambda r: r.group_no)}
    centres = {g: [sum(x) / len(own) for x in zip(*own)] for g, own in members.items()}
    for r in rows:
        assert r.distance == pytest.approx(_distance(profiles[r.machine_id], centres[r.group_no]), abs=1e-6)
        assert r.distance <= 1.01 * min(_distance(profiles[r.machine_id], c) for c in centres.values()) + 1e-9


def test_profiles_and_few_machines(spark):
    rows = [("A", 0, 50.0), ("A", 86400, 60.0), ("A", 3600, 70.0), ("B", 0, 50.0), ("B", 7200, 50.0), ("C", 90_000, 50.0)]
    measured = spark.createDataFrame(rows, MEASURED)
    assert {r.machine_id: r.profile for r in daily_profiles(measured).collect()} == {"A": [55.0, 70.0] + [60.0] * 22, "B": [50.0] * 24, "C": [50.0] * 24}
    groups = {r.machine_id: (r.group_no, r.distance) for r in machine_groups(measured, 3).collect()}
    assert groups["B"] == groups["C"] != groups["A"] and {d for _, d in groups.values()} == {0.0}
    assert {r.group_no for r in machine_groups(measured, 1).collect()} == {1}
    assert machine_groups(measured.limit(0)).count() == 0


def test_only_gaps_need_the_median_of_all(spark):
    """Machines that were measured in every hour are not looked at a second time."""
    measured = spark.range(96).selectExpr("string(id % 2) machine_id", "id * 1800 timestamp", "float(id) temperature")
    profiles = daily_profiles(measured)
    assert {r.machine_id: r.profile[:2] for r in profiles.collect()} == {"0": [24.0, 26.0], "1": [25.0, 27.0]}
    assert "percentile" not in profiles._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]


@pytest.mark.parametrize("job", [lambda m: alerting.backtest_rules(m, range(70, 91), 10), alerting.triage], ids=["backtest", "triage"])
def test_history_is_shuffled_once(spark, job):
    path = fresh_dir(spark, "measured")
    spark.range(2000).selectExpr("string(id % 7) machine_id", "id * 1000 timestamp", "float(id % 100) temperature").write.parquet(path)
    found = job(spark.read.parquet(path))
    found.collect()
    plan = found._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert "ReusedExchange" in plan


def test_report_holds_temperatures_across_days(spark):
    """A hot row holds until the next sound one, whatever day that is on; the fault in between does not count."""
    day = 86400
    rows = [("A", day - 600, 85.0), ("A", day + 60, 900.0), ("A", day + 300, 70.0), ("A", 3 * day - 5, 81.0), ("A", 9 * day, 99.0)]
    rows += [("B", ts, 20.0 + ts % 7) for ts in range(0, 3 * day, 7200)] + [("C", 8 * day, 90.0)]
    report = alerting.maintenance_report(spark.createDataFrame(rows, MEASURED), day // 2)
    assert [(r.rank, r.machine_id, r.readings, r.hot_seconds) for r in report.orderBy("rank").collect()] == [(1, "A", 4 - 1, 900 + 3600), (2, "B", 30, 0)]


def test_report_needs_no_second_shuffle(spark):
    """Rows judged for faults still lie by slot, where the report looks for the next of them."""
    measured = spark.createDataFrame([("A", k * 1000, 85.0) for k in range(300)], MEASURED)
    sound = alerting.with_faults(alerting.in_slots(measured)).where("not fault")
    by_slot = sound.groupBy("machine_id", "_slot").agg(F.max("temperature"))
    by_slot.collect()
    plan = by_slot._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert not re.search(r"hashpartitioning\(machine_id#\d+, _slot#\d+L, \d+\), ENSURE", plan)
