"""Linking of tool calls; the conversations are made up for the test."""

import json
import random

from heatwatch.llm.tool_calls import call_steps, link_tool_calls


def test_links_orders_and_checks(spark):
    calls = [
        (1, 1, "a", "find", '{"q": "x",  "n": 2}'),
        (1, 3, "b", "find", '{"n": 1.5, "q": "$a"}'),
        (1, 5, "c", "find", '{"q": "$b", "extra": {"z": 1, "b": [2, null]}}'),
        (1, 7, "d", "find", '{"q": "$e"}'),
        (1, 8, "e", "find", '{"q": "$d"}'),
        (2, 1, "a", "other", "{}"),
        (2, 2, "b", "find", "not json"),
        (2, 3, "c", None, None),
        (2, 9, "b", "find", '{"q": "later row of the same call"}'),
        (2, 4, None, "find", "{}"),
        (None, 4, "x", "find", "{}"),
    ]
    results = [(1, 2, "a", "found"), (1, 2, "b", "early"), (1, 6, "c", None), (1, 9, "d", "r"), (1, 9, "e", "r"), (9, 9, "z", "r")]
    parameters = [("find", "q", "string", True), ("find", "n", "integer", False), ("find", "n", "integer", False)]
    got = link_tool_calls(
        spark.createDataFrame(calls, "conv_id int, turn int, call_id string, name string, arguments string"),
        spark.createDataFrame(results, "conv_id int, turn int, call_id string, content string"),
        spark.createDataFrame(parameters, "tool string, parameter string, type string, required boolean"),
    )
    rows = {(r.conv_id, r.call_id): r for r in got.collect()}
    assert {k: (r.step, r.errors) for k, r in rows.items()} == {
        (1, "a"): (0, []),
        (1, "b"): (1, ["n is no integer", "result before call"]),
        (1, "c"): (2, ["unknown argument extra"]),
        (1, "d"): (None, ["needs itself"]),
        (1, "e"): (None, ["needs itself"]),
        (2, "a"): (0, ["unknown tool other", "no result"]),
        (2, "b"): (0, ["arguments are no JSON object", "missing argument q", "no result"]),
        (2, "c"): (0, ["arguments are no JSON object", "unknown tool null", "no result"]),
    }
    assert rows[1, "a"].json == '{"arguments":{"n":2,"q":"x"},"call_id":"a","name":"find","result":"found"}'
    assert json.loads(rows[1, "c"].json)["arguments"]["extra"] == {"b": [2, None], "z": 1}
    empty = [spark.createDataFrame([], frame) for frame in ("conv_id int, turn int, call_id string, name string, arguments string", "conv_id int, turn int, call_id string, content string", "tool string, parameter string, type string, required boolean")]
    assert link_tool_calls(*empty).count() == 0


def longest_chains(needs, calls):
    """The step of each call, by following every chain; None in and behind circles."""
    steps = {}

    def step(call, above):
        if call in above:
            return None
        if call not in steps:
            below = [step(other, above | {call}) for other in needs.get(call, ())]
            if None in below:
                return None
            steps[call] = 1 + max(below, default=-1)
        return steps[call]

    return {call: step(call, frozenset()) for call in calls}


def test_steps_of_long_and_branching_chains(spark):
    rng = random.Random(6)
    needs = {(1, k): [k - 1] for k in range(1, 300)}
    needs |= {(conv, k): rng.sample(range(k), min(k, rng.randint(0, 2))) for conv in range(2, 12) for k in range(30)}
    needs |= {(12, k): [(k + 1) % 7] for k in range(7)} | {(12, 8): [3], (12, 9): [10]}
    calls = [*needs, (1, 0), (12, 10)]
    call_rows = spark.createDataFrame([(conv, str(k)) for conv, k in calls], "conv_id int, call_id string")
    arguments = spark.createDataFrame([(conv, str(k), f'"${other}"') for (conv, k), others in needs.items() for other in others], "conv_id int, call_id string, value string")
    got = {(r.conv_id, int(r.call_id)): r.step for r in call_steps(call_rows, arguments).collect()}
    want = longest_chains({call: [(call[0], other) for other in others] for call, others in needs.items()}, calls)
    assert got == {call: step for call, step in want.items() if step is not None}
    assert got[1, 299] == 299 and (12, 8) not in got
