"""Links the tool calls of conversations to their results and orders and checks them.

Calls and results are joined by call identifier. A call whose arguments name the result of
another call (``"$<call id>"``) comes after it. Arguments are checked against the tools'
parameters, and everything is written as canonical JSON: sorted keys, no blanks. All of it is
built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heatwatch.session import shared_dir

CALLS = "conv_id, turn, call_id, name, arguments"
#: JSON types by the first word of what Spark calls them.
_TYPES = {"STRING": "string", "BIGINT": "integer", "BOOLEAN": "boolean", "DOUBLE": "number", "DECIMAL": "number", "ARRAY": "array", "OBJECT": "object", "VOID": "null"}


def _arguments(calls: DataFrame) -> DataFrame:
    """A row for each argument: ``conv_id``, ``call_id``, ``tool``, ``parameter``, ``value`` (JSON) and ``type``."""
    given = F.try_variant_get(F.try_parse_json("arguments"), "$", "map<string, variant>")
    each = calls.select("conv_id", "call_id", F.col("name").alias("tool"), F.explode(given).alias("parameter", "given"))
    named = F.create_map(*(F.lit(x) for pair in _TYPES.items() for x in pair))
    kind = named[F.regexp_extract(F.schema_of_variant("given"), "^[A-Z]+", 0)]
    return each.select("conv_id", "call_id", "tool", "parameter", F.to_json("given").alias("value"), kind.alias("type"))


def argument_errors(calls: DataFrame, arguments: DataFrame, parameters: DataFrame) -> DataFrame:
    """``conv_id``, ``call_id`` and sorted ``errors`` of calls whose arguments don't fit.

    ``parameters`` has a row for each parameter: ``tool``, ``parameter``, ``type`` (a JSON
    schema type) and ``required``. Tools without a row are unknown. An integer is a number too.
    """
    wanted = parameters.select("tool", "parameter", F.col("type").alias("wanted"), "required").dropDuplicates(["tool", "parameter"])
    fits = (F.col("type") == F.col("wanted")) | (F.col("type") == "integer") & (F.col("wanted") == "number")
    given = arguments.join(wanted, ["tool", "parameter"], "left")
    wrong = F.when(F.col("wanted").isNull(), F.concat(F.lit("unknown argument "), "parameter")).when(~fits, F.concat("parameter", F.lit(" is no "), "wanted"))
    wrong = given.select("conv_id", "call_id", wrong.alias("error"))
    must = calls.select("conv_id", "call_id", F.col("name").alias("tool")).join(wanted.where("required").select("tool", "parameter"), "tool")
    missing = must.join(arguments.select("conv_id", "call_id", "parameter"), ["conv_id", "call_id", "parameter"], "left_anti")
    missing = missing.select("conv_id", "call_id", F.concat(F.lit("missing argument "), "parameter").alias("error"))
    unknown = calls.join(wanted.select(F.col("tool").alias("name")).distinct(), "name", "left_anti")
    unknown = unknown.select("conv_id", "call_id", F.concat(F.lit("unknown tool "), F.coalesce("name", F.lit("null"))).alias("error"))
    no_object = F.coalesce(~F.schema_of_variant(F.try_parse_json("arguments")).startswith("OBJECT"), F.lit(True))
    broken = calls.where(no_object).select("conv_id", "call_id", F.lit("arguments are no JSON object").alias("error"))
    found = wrong.unionByName(missing).unionByName(unknown).unionByName(broken).where("error is not null")
    return found.groupBy("conv_id", "call_id").agg(F.array_sort(F.collect_set("error")).alias("errors"))


def call_steps(calls: DataFrame, arguments: DataFrame) -> DataFrame:
    """``conv_id``, ``call_id`` and ``step``: 0 for calls that need no other call, else one more than the latest that they need.

    Calls in a circle, and those that need them, never get a step and are not listed. A step
    is the length of the longest chain of needed calls. Chains are followed 1, 2, 4 and more
    calls at a time, so a chain of a thousand calls takes ten rounds each way.
    """
    key = ["conv_id", "call_id"]
    every = calls.select(*key).distinct().checkpoint()
    needs = arguments.select(*key, F.regexp_extract("value", r'^"\$(.+)"$', 1).alias("needed")).where("needed <> ''").distinct()
    jumps = [needs.join(every.withColumnRenamed("call_id", "needed"), ["conv_id", "needed"]).select(*key, "needed").checkpoint()]
    most = every.groupBy("conv_id").count().agg(F.coalesce(F.max("count"), F.lit(0))).first()[0]
    while 1 << len(jumps) <= most and not jumps[-1].isEmpty():
        further = jumps[-1].toDF("conv_id", "needed", "further")
        jumps.append(jumps[-1].join(further, ["conv_id", "needed"]).select(*key, F.col("further").alias("needed")).distinct().checkpoint())
    reached = every.select(*key, F.col("call_id").alias("at"), F.lit(0).alias("step"))
    for k in reversed(range(len(jumps))):
        further = reached.join(jumps[k].toDF("conv_id", "at", "next"), ["conv_id", "at"], "left").withColumn("moved", F.max(F.col("next").isNotNull()).over(Window.partitionBy(*key)))
        moved = further.where(~F.col("moved") | F.col("next").isNotNull())
        reached = moved.select(*key, F.coalesce("next", "at").alias("at"), F.when(F.col("moved"), F.col("step") + (1 << k)).otherwise(F.col("step")).alias("step")).distinct().checkpoint()
    # Only in a circle can a chain have as many calls as the conversation.
    return reached.select(*key, "step").distinct().where(F.col("step") < most)


def message_rows(messages: DataFrame) -> DataFrame:
    """Turns that are neither calls nor results, in the columns of ``link_tool_calls``.

    ``messages`` has ``conv_id``, ``turn``, ``role`` and ``content``. They have no step, call
    identifier or errors; ``json`` holds the role and the content.
    """
    nothing = [F.lit(None).cast("int").alias("step"), "turn", F.lit(None).cast("string").alias("call_id"), F.array().cast("array<string>").alias("errors")]
    return messages.select("conv_id", *nothing, F.to_json(F.struct("content", "role")).alias("json"))


def link_tool_calls(calls: DataFrame, results: DataFrame, parameters: DataFrame) -> DataFrame:
    """One row for each call, in order of ``conv_id``, ``step``, ``turn`` and ``call_id``.

    ``calls`` has ``conv_id``, ``turn``, ``call_id``, ``name`` and ``arguments`` (JSON text);
    ``results`` has ``conv_id``, ``call_id``, ``turn`` and ``content``. Returned are
    ``conv_id``, ``step``, ``turn``, ``call_id``, ``errors`` and ``json``, the call with its
    result. Other columns are ignored.

    Of rows with the same conversation and call identifier, the one of the earliest turn
    counts. Calls without an identifier or conversation are left out, as are results
    without a call. Calls in a circle have a NULL step and an error; so do, without a NULL
    step, calls that have no result, or one from an earlier turn.
    """
    shared_dir(calls.sparkSession)
    key = ["conv_id", "call_id"]
    first = F.min(F.struct("turn", "name", "arguments")).alias("_first")
    calls = calls.where("conv_id is not null and call_id is not null").groupBy(*key).agg(first).select(*key, "_first.*").checkpoint()
    answers = results.where("conv_id is not null and call_id is not null").groupBy(*key).agg(F.min(F.struct("turn", "content")).alias("answer"))
    arguments = _arguments(calls).checkpoint()
    linked = calls.join(answers, key, "left").join(call_steps(calls, arguments), key, "left").join(argument_errors(calls, arguments, parameters), key, "left")
    order = F.when(F.col("answer").isNull(), "no result").when(F.col("answer.turn") < F.col("turn"), "result before call")
    circle = F.when(F.col("step").isNull(), "needs itself")
    errors = F.array_compact(F.concat(F.coalesce("errors", F.array().cast("array<string>")), F.array(order, circle)))
    shown = F.struct(F.try_parse_json("arguments").alias("arguments"), "call_id", "name", F.col("answer.content").alias("result"))
    return linked.select("conv_id", "step", "turn", "call_id", errors.alias("errors"), F.to_json(shown).alias("json"))
