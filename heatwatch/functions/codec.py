"""Wire format of a reading: one UTF-8 JSON object per message value, no key.

Decoding is permissive and never drops a message: each value gives exactly one reading,
with NULL for a field that is missing, JSON null or no number where one is due, and three
NULLs for a value that does not start with one complete JSON object. A machine id that is
no string becomes its JSON text. Encoding is the exact inverse.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The fixed reading schema: epoch seconds, machine id as sent, degrees Celsius (32-bit).
READING_SCHEMA = T.StructType(
    [
        T.StructField("timestamp", T.LongType()),
        T.StructField("machine_id", T.StringType()),
        T.StructField("temperature", T.FloatType()),
    ]
)

_TEMPERATURE_TEXT = T.StructType([T.StructField("temperature", T.StringType())])

# Quoted spellings of infinity that count as numbers. The JSON reader itself already
# accepts "NaN", "Infinity", "+Infinity", "-Infinity", "+INF" and "-INF"; a bare "INF"
# is the one spelling it leaves NULL.
_UNSIGNED_INF = "INF"


def payload_text(value: Column) -> Column:
    """Message bytes as text; invalid UTF-8 sequences become U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


def decode(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Messages (a ``value`` column, batch or stream) to readings.

    ``keep`` names message columns carried along, such as ``partition`` and ``offset``.
    One row out per row in; the three reading fields come last.

    The payload is parsed exactly once per message. The parsed struct is emitted by a
    one-element ``explode`` (one row out per row in): filters on the reading fields,
    such as a completeness check, then stay above the parse. Through a plain projection
    the optimizer would push them below it and substitute the parse expression into
    every conjunct, parsing each payload once per conjunct.
    """
    text = messages.select(*keep, payload_text(F.col("value")).alias("_txt"))
    parsed = text.select(*keep, F.explode(F.array(F.from_json(F.col("_txt"), READING_SCHEMA))).alias("_r"), "_txt")
    # Only rows whose temperature came out NULL are parsed a second time, as text, to
    # recognise a quoted bare "INF"; every other row keeps the single parse.
    quoted_inf = F.from_json(F.col("_txt"), _TEMPERATURE_TEXT).temperature == F.lit(_UNSIGNED_INF)
    temperature = F.when(F.col("_r.temperature").isNull() & quoted_inf, F.lit(float("inf")).cast("float")).otherwise(
        F.col("_r.temperature")
    )
    return parsed.select(
        *keep,
        F.col("_r.timestamp").alias("timestamp"),
        F.col("_r.machine_id").alias("machine_id"),
        temperature.alias("temperature"),
    )


def _json_temperature(t: Column) -> Column:
    """Temperature as JSON text: NaN and infinities as strings the decoder accepts."""
    return (
        F.when(t.isNull(), F.lit("null"))
        .when(F.isnan(t), F.lit('"NaN"'))
        .when(t == F.lit(float("inf")).cast("float"), F.lit('"Infinity"'))
        .when(t == F.lit(float("-inf")).cast("float"), F.lit('"-Infinity"'))
        .otherwise(t.cast("string"))
    )


def encode_value(timestamp: Column, machine_id: Column, temperature: Column) -> Column:
    """One reading as the UTF-8 bytes of a JSON object (NULL fields as JSON null)."""
    # to_json of a one-element array gives a correctly escaped JSON string literal.
    listed = F.to_json(F.array(machine_id))
    quoted = F.substring(listed, F.lit(2), F.length(listed) - 2)
    mid = F.when(machine_id.isNull(), F.lit("null")).otherwise(quoted)
    text = F.concat(
        F.lit('{"timestamp": '),
        F.coalesce(timestamp.cast("string"), F.lit("null")),
        F.lit(', "machine_id": '),
        mid,
        F.lit(', "temperature": '),
        _json_temperature(temperature),
        F.lit("}"),
    )
    return F.encode(text, "UTF-8")


def encode(readings: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Readings to keyless messages: ``key BINARY`` (NULL) and ``value BINARY``.

    ``keep`` names columns carried along; they come first.
    """
    return readings.select(
        *keep,
        F.lit(None).cast("binary").alias("key"),
        encode_value(F.col("timestamp"), F.col("machine_id"), F.col("temperature")).alias("value"),
    )
