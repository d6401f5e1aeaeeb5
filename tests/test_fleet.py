"""Silent periods, the machine registry and the audit of archive merges."""

import os

import duckdb
import pytest
from pyspark.sql import functions as F

from heatwatch.operators.fleet import machine_registry, silent_periods
from heatwatch.operators.forecast import hourly_forecast
from heatwatch.plans import fleet

READING = "timestamp bigint, machine_id string, temperature float"


def test_silent_periods_match_all_gaps(spark):
    times = {"A": [0, 3599, 3600, 7200, 10801, 10801, 20000], "B": [50, 3651, 7251], "C": [30000], "D": [29000]}
    rows = [(t, m, 70.0) for m, ts in times.items() for t in ts] + [(-5, "A", 70.0), (30001, "B", 70.0)]
    expected = set()
    for machine, ts in times.items():
        ts = sorted(set(ts))
        for last, after in zip(ts, [*ts[1:], None]):
            gap = (30000 if after is None else after) - last
            if gap > 3600:
                expected.add((machine, last, after, gap))
    got = silent_periods(spark.createDataFrame(rows, READING), 30000).collect()
    assert len(got) == len(expected) and {tuple(r) for r in got} == expected


def test_registry_joins_spellings(spark):
    ids = ["ROTOR_01", " rotor-01", "ROTOR_01\u200b", "ROTOR_1", " ", "", None, "ROTOR_01"]
    rows = [(i if i else -1, m, None) for i, m in enumerate(ids)]
    got = sorted(map(tuple, machine_registry(spark.createDataFrame(rows, READING)).collect()))
    assert got == [
        ("ROTOR_01", "ROTOR", [" rotor-01", "ROTOR_01", "ROTOR_01\u200b"], 4, 1, 7),
        ("ROTOR_1", "ROTOR", ["ROTOR_1"], 1, 3, 3),
    ]


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", [(fleet.archive_lag_by_partition, fleet.ARCHIVE_LAG_SQL), (fleet.archive_merge_audit, fleet.MERGE_FAULTS_SQL)])
def test_ledger_jobs_match_sql(spark, data_root, size, job, sql):
    folder = os.path.join(data_root, size)
    con = duckdb.connect()
    for table in ("temp_messages", "archive_merges"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    expected = con.sql(sql)
    got = job(spark, folder)
    assert got.columns == expected.columns
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(expected.fetchall(), key=repr)


def test_forecast_beats_the_mean(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    got = fleet.temperature_forecast(spark, folder)
    known = "temperature is not null and timestamp between 0 and 1748735999 and not isnan(temperature) and abs(temperature) < float('inf')"
    means = spark.read.parquet(f"{folder}/temp_archive.parquet").where(known).groupBy("machine_id").agg(F.avg("temperature").alias("mean"))
    assert got.count() == 168 * means.where("machine_id is not null").count()
    assert got.where("predicted is null or isnan(predicted)").isEmpty()
    errors = got.join(means, "machine_id").where("actual is not null").agg(F.median(F.abs(F.col("predicted") - F.col("actual"))), F.median(F.abs(F.col("mean") - F.col("actual"))))
    forecast, constant = errors.first()
    assert forecast < constant


def test_forecast_follows_the_machine_and_the_fleet(spark):
    # A and B are ten degrees warmer from noon; B has no reading in the afternoon.
    rows = [(86400 * d + 3600 * h, m, level + 10.0 * (h >= 12)) for m, level in (("A", 50), ("B", 70)) for d in range(50) for h in range(24 if m == "A" else 12)]
    got = {(r.machine_id, r.hour_ts // 3600 % 24): r.predicted for r in hourly_forecast(spark.createDataFrame(rows, READING), 86400 * 60, 24).collect()}
    assert len(got) == 48
    assert got["A", 13] - got["A", 3] > 8 and got["B", 13] - got["B", 3] > 0
