"""Repairs of conversations against a search through all edits; the turns are made up for the test."""

import hashlib
import random
from functools import cache

from heatwatch.llm.turn_repair import cheapest_edits, judge_turns, repair_report, repaired_turns

SCHEMA = "conv_id bigint, turn int, role string, text string, place int, edit string"


def best_audit(turns):
    """The least (cost, letters), by trying every edit at every turn."""

    @cache
    def best(i, last, room):
        ways = [(0, "")] if i == len(turns) and last in ("", "a") else []
        wanted = "a" if last == "u" else "u"

        def add(cost, letter, rest):
            if rest:
                ways.append((cost + rest[0], letter + rest[1]))

        if room:
            add(2, "I", best(i, wanted, room - 1))
        if i < len(turns):
            add(3, "D", best(i + 1, last, 3))
            role = turns[i].lower()
            if role != "-":
                cut_off = turns[i] != role
                add(cut_off, "K", best(i + 1, role, 3) if role == wanted or role == "s" and not last else None)
                add(2 + cut_off, "R", best(i + 1, wanted, 3) if role != wanted else None)
        return min(ways) if ways else None

    return best(0, "", 3)


def cost_of(turns, audit):
    cost, left = 0, iter(turns)
    for edit in audit:
        turn = "" if edit == "I" else next(left)
        cost += {"D": 3, "I": 2, "K": 0, "R": 2}[edit] + (edit in "KR" and turn.isupper())
    assert next(left, None) is None
    return cost


def test_edits_are_the_cheapest_and_first():
    rng = random.Random(1)
    for _ in range(3000):
        turns = "".join(rng.choices("suauaUA-So", k=rng.randint(0, 8)))
        audit = "".join(edit for edit, _ in cheapest_edits(turns))
        assert (cost_of(turns, audit), audit) == best_audit(turns), turns


def test_long_conversation_has_the_cost_of_its_parts():
    """Rows of the table that were not stored are computed again."""
    part = "uauaauauu-uA"
    assert cost_of(part * 200, "".join(e for e, _ in cheapest_edits(part * 200))) == 200 * best_audit(part)[0]


def plain_report(rows):
    out = {}
    for conv in {r[0] for r in rows}:
        own = sorted(((t is not None, t or 0, " " if r is None else r, " " if x is None else x) for c, t, r, x, *_ in rows if c == conv), key=lambda r: (r[0], r[1], r[2].encode(), r[3].encode()))
        seen, faults, turns = set(), [], ""
        for _, _, role, text in own:
            end = text.rstrip(" \t\n\x0b\f\r")[-1:]
            faults.append("blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else "")
            seen.add((role, text))
            symbol = role[:1] if role[:1] in ("s", "u", "a") else "o"
            turns += "-" if faults[-1] in ("blank", "duplicate") else symbol.upper() if faults[-1] else symbol
        numbers = {t for known, t, *_ in own if known}
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        pairs = [a[2][:1] + b[2][:1] for a, b in zip(own, own[1:])]
        cost, audit = best_audit(turns)
        left, repaired = iter(own), []
        for edit, (_, given) in zip(audit, cheapest_edits(turns)):
            _, _, role, text = (0, 0, "", "") if edit == "I" else next(left)
            if edit != "D":
                repaired.append(f"{given or role}:{text}")
        assert "".join(r[0] for r in repaired) in {"", *(s + "ua" * k for s in ("", "s") for k in range(1, 30))}
        out[conv] = (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), sum(p not in ("su", "ua", "au") for p in pairs), cost, audit, hashlib.sha256("\n".join(repaired).encode()).hexdigest())
    return out


def test_report_against_a_plain_version(spark):
    rng = random.Random(2)
    texts = ["Hello.", "Hello", "What? ", "", " \n", None, "Ça va !", "So…", "Yes!\t"]
    rows = [
        (rng.choice([None, *range(40)]), rng.choice([None, *range(9)]), rng.choice(["user", "assistant", "system", "tool", "", None, "user", "assistant"]), rng.choice(texts) if rng.random() < 0.5 else f"Line {rng.random()}.", 1, "x")
        for _ in range(400)
    ]
    rows += [(100, k, "user", "Again.", 1, "x") for k in range(50)] + [(101, k, ("user", "assistant")[k % 2], "word " * 20_000 + f"{k}.", 1, "x") for k in range(7)]
    got = {r.conv_id: tuple(r)[1:] for r in repair_report(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == plain_report(rows)


def test_repaired_turns(spark):
    rows = [(1, 0, "system", "Be brief."), (1, 1, "user", "Hi!"), (1, 2, "user", "Still there?"), (1, 3, "assistant", "Yes"), (1, 4, "assistant", "  ")]
    judged = judge_turns(spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string"))
    got = [tuple(r)[2:] for r in repaired_turns(judged).orderBy("step").collect()]
    assert got == [("K", "system", "Be brief.", 0), ("D", "user", "Hi!", 3), ("K", "user", "Still there?", 0), ("K", "assistant", "Yes", 1), ("D", "assistant", "  ", 3)] or got == [
        ("K", "system", "Be brief.", 0), ("K", "user", "Hi!", 0), ("I", "assistant", "", 2), ("K", "user", "Still there?", 0), ("K", "assistant", "Yes", 1), ("D", "assistant", "  ", 3),
    ]


def test_empty_table(spark):
    assert repair_report(spark.createDataFrame([], SCHEMA)).count() == 0
