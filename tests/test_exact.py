"""Exact arithmetic: half-up rounding against Python's Decimal, and results that do not
depend on partitioning."""

import math
import random
from decimal import ROUND_HALF_UP, Decimal, getcontext

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from heatwatch.functions.exact import mean_1dp, mean_temperature, percent_2dp
from heatwatch.operators import serving, stats
from heatwatch.operators.readings import complete
from heatwatch.sources.tables import all_readings


getcontext().prec = 60


def _half_up(x: Decimal, places: str) -> float:
    return float(x.quantize(Decimal(places), rounding=ROUND_HALF_UP))


@settings(max_examples=30, deadline=None)
@given(st.lists(st.integers(min_value=-40000, max_value=40000), min_size=1, max_size=40))
def test_mean_matches_decimal(spark, cents_list):
    df = spark.createDataFrame([(c,) for c in cents_list], "c bigint")
    got = df.agg(mean_1dp(F.sum("c"), F.count("c")).alias("m")).first().m
    exact = Decimal(sum(cents_list)) / Decimal(100 * len(cents_list))
    assert got == _half_up(exact, "0.1")


@settings(max_examples=30, deadline=None)
@given(st.integers(min_value=0, max_value=10**9), st.integers(min_value=1, max_value=10**9))
def test_percent_matches_decimal(spark, part, extra):
    whole = part + extra
    got = spark.range(1).select(percent_2dp(F.lit(part), F.lit(whole)).alias("p")).first().p
    assert got == _half_up(Decimal(100 * part) / Decimal(whole), "0.01")


def test_means_of_any_finite_readings(spark):
    rng = random.Random(7)
    groups = [[rng.choice([-1, 1]) * rng.uniform(1, 2) * 2.0 ** rng.randint(-10, 126) for _ in range(rng.randint(1, 20))] for _ in range(300)]
    rows = [(i, t) for i, group in enumerate(groups) for t in group]
    stored = spark.createDataFrame(rows, "i int, t float")
    for row in stored.groupBy("i").agg(F.collect_list("t").alias("ts"), mean_temperature(F.col("t")).alias("mean")).collect():
        exact = sum(Decimal(repr(t)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP) for t in row.ts) / len(row.ts)
        assert abs(Decimal(row.mean) - exact) <= Decimal("0.0501") + Decimal(max(map(abs, row.ts))) * Decimal("1e-15")


@pytest.mark.parametrize("hot", [1e16, 1e17, 1e30, 3.4e38])
def test_statistics_with_readings_of_any_size(spark, hot):
    rows = [(i, "ROTOR_000001", hot) for i in range(25)] + [(30, "ROTOR_000001", 70.5), (31, "ROTOR_000001", float("nan"))]
    readings = spark.createDataFrame(rows, "timestamp bigint, machine_id string, temperature float")
    stored = readings.first().temperature
    row = stats.machine_stats(readings).first()
    assert row.max_temp == stored
    assert math.isclose(row.mean_temp, (25 * stored + 70.5) / 26, rel_tol=1e-14)
    assert serving.fleet_snapshot(readings, 100).first().max_temperature == stored


def test_large_readings_that_cancel_leave_the_small_ones(spark):
    rows = [(3.4e38,), (-3.4e38,), (1e17,), (-1e17,), (72.35,), (float("inf"),), (None,)]
    assert spark.createDataFrame(rows, "t float").agg(mean_temperature(F.col("t")).alias("m")).first().m == 14.5


def test_results_do_not_depend_on_partitioning(spark, odd_dir):
    readings = complete(all_readings(spark, odd_dir))
    base = sorted(map(tuple, stats.machine_stats(readings).collect()), key=repr)
    for n in (1, 7, 31):
        shuffled = readings.repartition(n, F.rand(seed=n))
        again = sorted(map(tuple, stats.machine_stats(shuffled).collect()), key=repr)
        assert again == base
