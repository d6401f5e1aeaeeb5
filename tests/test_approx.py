"""The approximate jobs against their tolerances, checked with exact counts."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from heatwatch.operators import stats
from heatwatch.operators.readings import complete
from heatwatch.sources.tables import all_readings


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_quantiles_within_rank_tolerance(spark, data_root, sf):
    readings = complete(all_readings(spark, f"{data_root}/{sf}"))
    got = {r.machine_id: r for r in stats.approx_quantiles(readings).collect()}
    pdf = readings.select("machine_id", "temperature").toPandas()
    pdf["temperature"] = pdf["temperature"].astype(np.float32)
    pdf = pdf[np.isfinite(pdf["temperature"])]
    assert set(got) == set(pdf["machine_id"])
    for mid, g in pdf.groupby("machine_id"):
        values = np.sort(g["temperature"].to_numpy())
        n = len(values)
        assert got[mid].readings == n
        for q, name in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99")):
            v = np.float32(getattr(got[mid], name))
            lo = np.searchsorted(values, v, side="left") + 1
            hi = np.searchsorted(values, v, side="right")
            assert hi >= lo, (mid, name, v)
            target = math.ceil(q * n)
            # Some rank held by the returned value lies within 0.01 * n of the target rank.
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, (mid, name, v, lo, hi, target)


@pytest.mark.parametrize("sf", ["sf0.01", "sf0.1", "odd"])
def test_active_machines_within_five_percent(spark, data_root, sf):
    readings = complete(all_readings(spark, f"{data_root}/{sf}"), calendar_range=True)
    got = {r.date: r.machines_est for r in stats.approx_active_machines(readings).collect()}
    exact = {
        r.date: r.n
        for r in readings.groupBy(F.date_from_unix_date(F.floor(F.col("timestamp") / 86400).cast("int")).alias("date"))
        .agg(F.count_distinct("machine_id").alias("n"))
        .collect()
    }
    assert set(got) == set(exact)
    for d, n in exact.items():
        if n < 100:
            assert got[d] == n
        else:
            assert abs(got[d] - n) <= 0.05 * n
