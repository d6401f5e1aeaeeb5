import math

from pyspark.sql import types as T

READINGS = T.StructType(
    [
        T.StructField("timestamp", T.LongType()),
        T.StructField("machine_id", T.StringType()),
        T.StructField("temperature", T.FloatType()),
    ]
)

# Ten readings around a year boundary: 1704067200 is 2024-01-01T00:00:00Z.
TEN_READINGS = [
    (1704067199, "ROTOR_01", 60.0),
    (1704067199, "PUMP_01", 90.0),
    (1704067200, "ROTOR_01", 80.0),
    (1704067260, "ROTOR_01", 80.01),
    (1704067260, "PUMP_01", 70.0),
    (1704067320, "TURBINE_01", 75.0),
    (1704067320, "TURBINE_01", 85.5),
    (1704067320, "TURBINE_01", 85.5),
    (1704067380, "ROTOR_01", None),
    (1704067380, "PUMP_02", 30.0),
]
TEN_AS_OF = 1704067380


def readings_df(spark, rows):
    return spark.createDataFrame(rows, READINGS)


def norm(v):
    """Comparable form of a cell: NaN as a marker, floats rounded to float32 precision."""
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 4)
    if isinstance(v, list):
        return tuple(norm(x) for x in v)
    return v


def rows_multiset(df_or_rows, cols=None):
    rows = df_or_rows.collect() if hasattr(df_or_rows, "collect") else df_or_rows
    out = []
    for r in rows:
        d = r.asDict() if hasattr(r, "asDict") else dict(r)
        keys = cols or list(d)
        out.append(tuple(norm(d[k]) for k in keys))
    return sorted(out, key=repr)
