import datetime as dt


from heatwatch.functions.calendar import with_calendar
from heatwatch.operators import stats
from heatwatch.operators.readings import alerts, complete
from heatwatch.operators.serving import (
    critical_machines,
    daily_trend,
    fleet_snapshot,
    history_panel,
    recent_alerts,
    snapshot_history,
)
from tests.helpers import TEN_AS_OF, TEN_READINGS, readings_df


def test_alerts_are_strictly_above_threshold(spark):
    got = sorted((r.machine_id, round(r.temperature, 2)) for r in alerts(readings_df(spark, TEN_READINGS)).collect())
    assert got == [("PUMP_01", 90.0), ("ROTOR_01", 80.01), ("TURBINE_01", 85.5), ("TURBINE_01", 85.5)]


def test_calendar_days_follow_event_time(spark):
    days = with_calendar(readings_df(spark, TEN_READINGS)).groupBy("year", "month", "day").count()
    assert sorted(tuple(r) for r in days.collect()) == [(2023, 12, 31, 2), (2024, 1, 1, 8)]


def test_calendar_guard_nulls_out_of_range_epochs(spark):
    df = readings_df(spark, [(1704067200000, "A", 1.0), (-1, "A", 1.0), (None, "A", 1.0), (253402300799, "A", 1.0)])
    rows = with_calendar(df).orderBy("day").collect()
    assert sum(1 for r in rows if r.date is None and r.year is None and r.day is None) == 3
    assert [r.year for r in rows if r.year is not None] == [9999]


def test_snapshot(spark):
    snap = fleet_snapshot(complete(readings_df(spark, TEN_READINGS)), TEN_AS_OF, 3600).first()
    assert snap.total_alerts == 4
    assert snap.machines_critical == ["ROTOR_01", "TURBINE_01"]
    assert snap.avg_temperature == 72.9
    assert snap.max_temperature == 90.0
    assert snap.timestamp == "2024-01-01T00:03:00"


def test_empty_snapshot(spark):
    snap = fleet_snapshot(complete(readings_df(spark, TEN_READINGS)), 10, 3600).first()
    assert (snap.total_alerts, snap.machines_critical, snap.avg_temperature, snap.max_temperature) == (0, [], None, None)


def test_machine_stats(spark):
    got = {r.machine_id: (r.mean_temp, r.max_temp, round(r.last_temp, 2)) for r in stats.machine_stats(complete(readings_df(spark, TEN_READINGS))).collect()}
    assert got == {
        "PUMP_01": (80.0, 90.0, 70.0),
        "PUMP_02": (30.0, 30.0, 30.0),
        "ROTOR_01": (73.3, 80.01, 80.01),
        "TURBINE_01": (82.0, 85.5, 85.5),
    }


def test_daily_trend_and_mean(spark):
    trend = daily_trend(spark, complete(readings_df(spark, TEN_READINGS)), TEN_AS_OF, 3).orderBy("rank").collect()
    assert [(r.rank, r.date, r.avg_temp) for r in trend] == [(1, "2024-01-01", 72.3), (2, "2023-12-31", 75.0), (3, "2023-12-30", None)]
    panel = history_panel(spark, complete(readings_df(spark, TEN_READINGS)), dt.date(2024, 1, 1), days=3).collect()
    assert {r.period_mean for r in panel} == {73.7}


def test_trend_day_counts(spark):
    r = complete(readings_df(spark, TEN_READINGS))
    assert daily_trend(spark, r, TEN_AS_OF).count() == 7
    assert daily_trend(spark, r, TEN_AS_OF, 1).count() == 1
    assert daily_trend(spark, r, TEN_AS_OF, 0).count() == 0
    assert daily_trend(spark, r, TEN_AS_OF, -1).count() == 0


def test_share(spark):
    got = {r.machine_id: (r.alerts, r.percent) for r in stats.alert_share(alerts(readings_df(spark, TEN_READINGS))).collect()}
    assert got == {"TURBINE_01": (2, 50.0), "PUMP_01": (1, 25.0), "ROTOR_01": (1, 25.0)}


def test_critical_ranking(spark):
    got = critical_machines(complete(readings_df(spark, TEN_READINGS)), 0, TEN_AS_OF).orderBy("rank").collect()
    assert [(r.rank, r.machine_id, round(r.temperature, 2), r.band) for r in got] == [(1, "TURBINE_01", 85.5, "red"), (2, "ROTOR_01", 80.01, "red")]


def test_recent_alert_limits(spark):
    rows = [(1700000000 + i, f"M_{i % 3}", 81.0 + i / 10) for i in range(25)]
    r = readings_df(spark, rows)
    for limit, n in [(100, 20), (21, 20), (5, 5), (0, 0), (-1, 0)]:
        page = recent_alerts(r, 1800000000, limit).collect()
        assert len(page) == n
        assert all(p["count"] == n for p in page)
    page = recent_alerts(r, 1800000000, 5).orderBy("rank").collect()
    assert [p.timestamp for p in page] == [1700000024, 1700000023, 1700000022, 1700000021, 1700000020]


def test_recent_alert_rejects_non_integer(spark):
    import pytest

    with pytest.raises(ValueError):
        recent_alerts(readings_df(spark, TEN_READINGS), TEN_AS_OF, "5")


def test_dashboard_panel_sample(spark):
    # The pie and gauge sample of the dashboard: 15 alerts split 8 / 5 / 2.
    rows = [(100 + i, "TURBINE_02", 85.3) for i in range(8)] + [(100 + i, "ROTOR_03", 82.1) for i in range(5)] + [(100 + i, "PUMP_02", 81.7) for i in range(2)]
    got = {r.machine_id: (r.alerts, r.percent) for r in stats.alert_share(readings_df(spark, rows)).collect()}
    assert got == {"TURBINE_02": (8, 53.33), "ROTOR_03": (5, 33.33), "PUMP_02": (2, 13.33)}


def test_snapshot_history_matches_single_snapshots(spark):
    r = complete(readings_df(spark, TEN_READINGS))
    hist = {row.as_of: row for row in snapshot_history(spark, r, (1704067199, 60, 4), lookback_s=120).collect()}
    assert len(hist) == 4
    for as_of, row in hist.items():
        one = fleet_snapshot(r, as_of, 120).first()
        assert (row.total_alerts, row.machines_critical, row.avg_temperature, row.max_temperature) == (
            one.total_alerts, one.machines_critical, one.avg_temperature, one.max_temperature)
        assert row.critical_count == len(one.machines_critical)
