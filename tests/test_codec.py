import math

from pyspark.sql import functions as F

from heatwatch.functions.codec import decode, encode
from tests.helpers import READINGS

BASE = '{"timestamp":1704067200,"machine_id":"A","temperature":81.5}'

# Deliberately malformed payloads, made up for the test.
DIRTY = [
    (BASE, (1704067200, "A", 81.5)),
    ('{"timestamp":1704067200,"machine_id":"A","temperature":81.5,"rpm":3}', (1704067200, "A", 81.5)),
    ('{"timestamp":1704067200,"machine_id":"A","temperature":85}', (1704067200, "A", 85.0)),
    ('{"timestamp":1704067200,"machine_id":"A","temperature":80.000001}', (1704067200, "A", 80.0)),
    ('{"timestamp":1704067200,"machine_id":"A","temperature":"85.5"}', (1704067200, "A", None)),
    ('{"timestamp":1704067200,"machine_id":"A","temperature":"hot"}', (1704067200, "A", None)),
    ('{"timestamp":1704067200,"machine_id":"A","temperature":""}', (1704067200, "A", None)),
    ('{"timestamp":1704067200,"machine_id":"A","temperature":null}', (1704067200, "A", None)),
    ('{"timestamp":1704067200,"machine_id":"A","temperature":NaN}', (1704067200, "A", "NaN")),
    ('{"timestamp":1704067200,"machine_id":"A","temperature":"NaN"}', (1704067200, "A", "NaN")),
    ('{"timestamp":1704067200,"machine_id":"A","temperature":1e40}', (1704067200, "A", math.inf)),
    ('{"timestamp":1704067200,"machine_id":"A","temperature":-1e40}', (1704067200, "A", -math.inf)),
    ('{"timestamp":1704067200,"machine_id":"A","temperature":"INF"}', (1704067200, "A", math.inf)),
    ('{"timestamp":1704067200,"machine_id":"A","temperature":"+INF"}', (1704067200, "A", math.inf)),
    ('{"timestamp":1704067200,"machine_id":"A","temperature":"-INF"}', (1704067200, "A", -math.inf)),
    ('{"timestamp":1704067200,"machine_id":"A","temperature":"Infinity"}', (1704067200, "A", math.inf)),
    ('{"timestamp":"x","machine_id":"A","temperature":81.5}', (None, "A", 81.5)),
    ('{"timestamp":"1704067200","machine_id":"A","temperature":81.5}', (None, "A", 81.5)),
    ('{"timestamp":1704067200.5,"machine_id":"A","temperature":81.5}', (None, "A", 81.5)),
    ('{"timestamp":1704067200000,"machine_id":"A","temperature":81.5}', (1704067200000, "A", 81.5)),
    ('{"timestamp":-1,"machine_id":"A","temperature":81.5}', (-1, "A", 81.5)),
    ('{"timestamp":1704067200,"machine_id":7,"temperature":81.5}', (1704067200, "7", 81.5)),
    ('{"timestamp":1704067200,"machine_id":" a-1​","temperature":81.5}', (1704067200, " a-1​", 81.5)),
    ('{"temperature":85.0}', (None, None, 85.0)),
    ('{\n  "machine_id": "A",\n  "temperature": 81.5,\n  "timestamp": 1704067200\n}', (1704067200, "A", 81.5)),
    (BASE + BASE, (1704067200, "A", 81.5)),
    ("not json", (None, None, None)),
    ("{}", (None, None, None)),
    ("", (None, None, None)),
    (None, (None, None, None)),
    (BASE[:-1], (None, None, None)),
    ("[" + BASE + "]", (None, None, None)),
]


def _cell(v):
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    return v


def test_dirty_payloads_decode_to_one_row_each(spark):
    rows = [(i, None if p is None else p.encode("utf-8")) for i, (p, _) in enumerate(DIRTY)]
    df = spark.createDataFrame(rows, "i int, value binary")
    out = {r.i: r for r in decode(df, keep=("i",)).collect()}
    assert len(out) == len(DIRTY)
    for i, (payload, expected) in enumerate(DIRTY):
        r = out[i]
        got = (r.timestamp, r.machine_id, _cell(r.temperature))
        exp = tuple(expected)
        if isinstance(exp[2], float) and not math.isinf(exp[2]):
            got = (got[0], got[1], round(got[2], 4))
            exp = (exp[0], exp[1], round(exp[2], 4))
        assert got == exp, payload


def test_invalid_utf8_becomes_replacement_character(spark):
    raw = b'{"timestamp":1,"machine_id":"A\xc3","temperature":2}'
    df = spark.createDataFrame([(raw,)], "value binary")
    assert decode(df).first().machine_id == "A�"


def test_encode_then_decode_is_exact(spark):
    # Odd readings made up for the test: NULLs, non-finite values, untidy ids.
    rows = [
        (1704067200, "ROTOR_01", 81.5),
        (None, None, None),
        (1, 'quote"back\\slash', float("nan")),
        (-1, "​x\n", float("inf")),
        (253402300799, "", float("-inf")),
        (9223372036854775807, "7", 80.01),
        (0, "ümlaut", -0.5),
        (5, None, 1e-5),
    ]
    df = spark.createDataFrame(rows, READINGS)
    back = decode(encode(df)).select("timestamp", "machine_id", "temperature")
    key = F.struct("timestamp", "machine_id", "temperature")
    left = df.select(key.alias("k")).groupBy("k").count()
    right = back.select(key.alias("k")).groupBy("k").count()
    assert left.join(right, left.k.eqNullSafe(right.k), "full").where(left["count"].isNull() | right["count"].isNull() | (left["count"] != right["count"])).count() == 0
    assert encode(df).where(F.col("key").isNotNull()).count() == 0


def test_ids_of_other_kinds_become_text_and_line_separators_survive(spark):
    bodies = ['{"x": 1}', "[1]", "true", "12", '"{\\"x\\":1}"', '"true"', '"[a"']
    rows = [(f'{{"timestamp": {k}, "machine_id": {body}, "temperature": 1.0}}'.encode(),) for k, body in enumerate(bodies)]
    got = {r.timestamp: r.machine_id for r in decode(spark.createDataFrame(rows, "value binary")).collect()}
    assert got == {0: '{"x":1}', 1: "[1]", 2: "true", 3: "12", 4: '{"x":1}', 5: "true", 6: "[a"}
    ids = ["a\u0085b", " ", "c ", 'q"\\\n']
    sent = spark.createDataFrame([(1, i, 2.5) for i in ids], "timestamp bigint, machine_id string, temperature float")
    assert sorted(r.machine_id for r in decode(encode(sent)).collect()) == sorted(ids)
