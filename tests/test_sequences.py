"""Order-dependent operators against a direct, per-machine scan in pandas."""

import math

import pytest

from heatwatch.operators.readings import complete
from heatwatch.operators.sequences import overheat_episodes, status_changes
from heatwatch.sources.tables import all_readings
from tests.helpers import readings_df, rows_multiset

# Hand-made timeline: ties, repeats, NaN, a run crossing chunk edges.
ROWS = [
    (10, "A", 85.0), (10, "A", 70.0), (20, "A", 81.0), (20, "A", 81.0), (30, "A", float("nan")),
    (3599, "A", 90.0), (3600, "A", 95.0), (7300, "A", 99.0), (7301, "A", 10.0), (7302, "A", 80.0),
    (5, "B", 80.5), (6, "B", 79.0), (6, "B", 79.0), (4000, "B", float("inf")),
    (1, "C", 20.0),
]


def _brute(pdf, threshold=80.0):
    changes, episodes = [], []
    for mid, g in pdf.groupby("machine_id", sort=False):
        g = g.assign(_nan=g.temperature.isna()).sort_values(["timestamp", "_nan", "temperature"], kind="mergesort")
        prev = None
        run = None
        for ts, t in zip(g.timestamp, g.temperature):
            crit = (t != t) or t > threshold
            if crit != (prev if prev is not None else False):
                changes.append((mid, int(ts), t, crit))
            prev = crit
            if crit:
                fin = t if (t == t and not math.isinf(t)) else None
                if run is None:
                    run = [int(ts), int(ts), 0, None]
                run[1] = int(ts)
                run[2] += 1
                if fin is not None:
                    run[3] = fin if run[3] is None else max(run[3], fin)
            elif run is not None:
                episodes.append((mid, *run))
                run = None
        if run is not None:
            episodes.append((mid, *run))
    return changes, episodes


def _as_pandas(df):
    import numpy as np

    pdf = df.toPandas()
    pdf["temperature"] = pdf["temperature"].astype(np.float32)
    return pdf


@pytest.mark.parametrize("chunk_s", [1, 60, 3600, 10**12])
def test_hand_made_timeline(spark, chunk_s):
    df = readings_df(spark, ROWS)
    exp_changes, exp_eps = _brute(_as_pandas(df))
    got = rows_multiset(status_changes(df, chunk_s=chunk_s), ["machine_id", "timestamp", "temperature", "critical"])
    assert got == rows_multiset([dict(zip(["machine_id", "timestamp", "temperature", "critical"], r)) for r in exp_changes])
    cols = ["machine_id", "start_ts", "end_ts", "readings", "peak_temp"]
    got = rows_multiset(overheat_episodes(df, chunk_s=chunk_s), cols)
    assert got == rows_multiset([dict(zip(cols, r)) for r in exp_eps])


@pytest.mark.parametrize("chunk_s", [600, 3600])
def test_odd_tables_match_direct_scan(spark, odd_dir, chunk_s):
    df = complete(all_readings(spark, odd_dir), calendar_range=True).cache()
    exp_changes, exp_eps = _brute(_as_pandas(df))
    got = rows_multiset(status_changes(df, chunk_s=chunk_s), ["machine_id", "timestamp", "temperature", "critical"])
    assert got == rows_multiset([dict(zip(["machine_id", "timestamp", "temperature", "critical"], r)) for r in exp_changes])
    cols = ["machine_id", "start_ts", "end_ts", "readings", "peak_temp"]
    got = rows_multiset(overheat_episodes(df, chunk_s=chunk_s), cols)
    assert got == rows_multiset([dict(zip(cols, r)) for r in exp_eps])
    df.unpersist()


def test_chunk_width_follows_volume():
    from heatwatch.operators.sequences import chunk_seconds

    # Small tables keep hour-long chunks; at 6e12 rows over 70 days, with a third on one
    # machine (about 3.3e5 rows a second), a 6-second chunk holds about 2e6 rows.
    assert chunk_seconds(464_588, 7 * 86400) == 3600
    assert chunk_seconds(6 * 10**12, 70 * 86400) == 6
    assert chunk_seconds(10**10, 7 * 86400) == 362
