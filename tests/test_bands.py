from pyspark.sql import functions as F

from heatwatch.functions.bands import ALERT_STEPS, CURVE_STEPS, GAUGE_STEPS, band
from heatwatch.functions.ids import machine_type, is_standard_id


def _bands(spark, values, steps, dtype="float", as_float=True):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r.b for r in df.select(band(F.col("v"), steps, as_float_compare=as_float).alias("b")).collect()]


def test_curve_band(spark):
    assert _bands(spark, [74.99, 75.0, 79.99, 80.0, None, float("nan"), float("inf"), float("-inf")], CURVE_STEPS) == [
        "green", "orange", "orange", "red", None, "red", "red", "green"]


def test_gauge_band(spark):
    assert _bands(spark, [69.99, 70.0, 80.0], GAUGE_STEPS) == ["green", "orange", "red"]


def test_alert_load_band(spark):
    assert _bands(spark, [0, 4, 5, 9, 10], ALERT_STEPS, "bigint", False) == ["green", "green", "yellow", "yellow", "red"]


def test_machine_type_and_standard_ids(spark):
    # Untidy ids made up for the test.
    ids = ["ROTOR_000417", " ROTOR_000417", "rotor_1", "PUMP-12", "TURBINE_", "X_12_3", "7", "", "ROTOR_01​", "ROTOR_01\n"]
    df = spark.createDataFrame([(i,) for i in ids], "m string")
    got = [(r.t, r.s) for r in df.select(machine_type(F.col("m")).alias("t"), is_standard_id(F.col("m")).alias("s")).collect()]
    assert got == [
        ("ROTOR", True), (" ROTOR", False), ("rotor", False), ("PUMP-12", False), ("TURBINE_", False),
        ("X_12", False), ("7", False), ("", False), ("ROTOR_01​", False), ("ROTOR_01\n", False)]


def test_time_styles(spark):
    import pytest

    from heatwatch.functions.calendar import format_time

    df = spark.createDataFrame([(1704067199,)], "t bigint")
    row = df.select(*[format_time(F.col("t"), s).alias(s) for s in ("epoch_s", "iso", "date", "epoch_ms")]).first()
    assert tuple(row) == (1704067199, "2023-12-31T23:59:59", "2023-12-31", 1704067199000)
    with pytest.raises(ValueError):
        format_time(F.col("t"), "rfc")


def test_rounding_is_half_up_on_exact_values(spark):
    from heatwatch.functions.exact import rounded

    df = spark.createDataFrame([(70.25,), (72.35,), (-0.05,), (float("nan"),), (None,)], "v float")
    assert [r.r for r in df.select(rounded(F.col("v"), 1).alias("r")).collect()] == [70.3, 72.4, -0.1, None, None]


def test_trend_mean(spark):
    from heatwatch.operators.serving import trend_mean

    trend = spark.createDataFrame([(72.3,), (75.0,), (None,)], "avg_temp double")
    assert trend_mean(trend).first().period_mean == 73.7
