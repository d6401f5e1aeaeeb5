"""Fuzzy line removal against a brute-force version over all pairs of lines."""

import random

from pyspark.sql import functions as F

from heatwatch.llm.line_copies import _buckets, _lines, repeated_lines, without_lines


def shingles(line):
    line = line.strip(" \t\r").lower()
    return {line[k : k + 5] for k in range(max(1, len(line) - 4))}


def plain_places(rows):
    """Positions of lines to remove, by comparing every pair of lines."""
    lines = sorted((i, k, line) for i, t in rows if t and i is not None for k, line in enumerate(t.split("\n")) if len(line.strip(" \t\r").split(" ")) > 2)
    sets = [shingles(x[2]) for x in lines]
    root = list(range(len(lines)))

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    for a in range(len(lines)):
        for b in range(a):
            if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    out = {}
    for k, (i, place, _) in enumerate(lines):
        if find(k) != k:
            out.setdefault(i, set()).add(place)
    return out


def test_removes_what_all_pairs_show(docs_of):
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefgéß", k=rng.randint(2, 7))) for _ in range(400)]
    bases = [[rng.choice(words) for _ in range(rng.choice([4, 12, 40, 90]))] for _ in range(120)]
    rows = []
    for i in range(150):
        lines = []
        for base in rng.sample(bases, 4):
            copy = list(base)
            for _ in range(rng.choice([0, 0, 1, 2])):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            lines.append(rng.choice(["", " "]) + " ".join(copy).title() + rng.choice(["", "\r"]))
        rows.append((i * 31 % 997, "\n".join([*lines, "", "Too short", "Too short"])))
    rows += [(2000, None), (2001, ""), (2002, "\n\n"), (None, rows[0][1])]
    want = plain_places(rows)
    got = {r.doc_id: set(r.places) for r in repeated_lines(docs_of(rows)).collect()}
    want, got = ({(i, k) for i, places in x.items() for k in places} for x in (want, got))
    assert len(want) > 300
    assert len(got & want) >= 0.97 * len(want)
    assert len(got - want) <= 0.01 * len(want)  # another first line where links are missing


def test_joins_a_large_group_through_its_middle(docs_of):
    """Most copies differ too much from each other, but none from the line they were made from."""
    rng = random.Random(5)
    base = ["".join(rng.choices("abcdefghijklmnop", k=6)) for _ in range(60)]
    rows = [(0, " ".join(base))]
    for i in range(1, 3001):
        copy = list(base)
        for k in rng.sample(range(60), 2):
            copy[k] = "".join(rng.choices("qrstuvwxyz", k=6))
        rows.append((i, " ".join(copy)))
    assert all(len(shingles(rows[0][1]) & shingles(t)) >= 0.8 * len(shingles(rows[0][1]) | shingles(t)) for _, t in rows)
    assert repeated_lines(docs_of(rows)).count() >= 0.995 * 3000  # a few share no bucket with any other


def test_finds_lines_with_changed_letters(docs_of):
    """One letter of a line of seven words, which breaks two of its seven pairs of words."""
    line = "several ordinary travellers crossed the northern mountains yesterday"
    rows = [(1, line), (2, line.replace("ordinary", "ordinarz"))]
    assert [(r.doc_id, r.places) for r in repeated_lines(docs_of(rows)).collect()] == [(2, [0])]


def test_finds_pairs_that_are_barely_similar(docs_of):
    rng = random.Random(8)
    rows = []
    for i in range(2000):
        words = [" ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=9)) for _ in range(20)) for _ in range(2)]
        rows += [(2 * i, words[0]), (2 * i + 1, words[0][:-21] + words[1][-21:])]
    assert repeated_lines(docs_of(rows)).count() >= 0.995 * 2000


def test_text_without_lines(spark):
    rows = [(1, "a\nb\n\nc", [1, 3]), (2, "a\nb", None), (3, None, [0]), (4, "a", [0])]
    frame = spark.createDataFrame(rows, "id int, text string, places array<int>")
    got = frame.select("id", without_lines(F.col("text"), F.col("places")).alias("t")).collect()
    assert {r.id: r.t for r in got} == {1: "a\n", 2: "a\nb", 3: None, 4: ""}


def test_empty_table(docs_of):
    assert repeated_lines(docs_of([])).count() == 0


def test_finds_lines_without_blanks(docs_of):
    line = "今天天气很好我们一起去公园散步然后回家吃饭看书睡觉明天再继续工作"
    rows = [(1, line), (2, f"New line here\n{line}"), (3, line[:-1] + "。"), (4, "短い行"), (5, "短い行")]
    assert {(r.doc_id, *r.places) for r in repeated_lines(docs_of(rows)).collect()} == {(2, 1), (3, 0)}


def test_unrelated_short_lines_rarely_meet(docs_of):
    """Each minimum has an order of its own, so lines of few characters differ in most bands."""
    rng = random.Random(9)
    syllables = ["th", "er", "an", "in", "on", "re", "ed", "st", "en", "at"]
    rows = [(i, " ".join("".join(rng.choices(syllables, k=2)) for _ in range(6))) for i in range(1500)]
    keys = _buckets(_lines(docs_of(rows), "doc_id", "text", 3)).distinct().groupBy("key").count()
    assert keys.where("count > 1").agg(F.coalesce(F.sum(F.expr("count * (count - 1) / 2")), F.lit(0))).first()[0] < 1500


def test_unrelated_long_lines_rarely_meet(docs_of):
    """Pairs of unrelated lines grow with the square of the table, so few of them may share a band."""
    rng = random.Random(9)
    syllables = ["th", "er", "an", "in", "on", "re", "ed", "st", "en", "at"]
    rows = [(i, " ".join("".join(rng.choices(syllables, k=2)) for _ in range(30))) for i in range(4000)]
    keys = _buckets(_lines(docs_of(rows), "doc_id", "text", 3)).groupBy("key").count()
    assert keys.agg(F.sum(F.expr("count * (count - 1) / 2"))).first()[0] < 8000


def test_buckets_are_made_by_spark_alone(docs_of, capsys):
    """No text leaves the JVM, and the texts are shuffled once."""
    _buckets(_lines(docs_of([(1, "a line of some words")]), "doc_id", "text", 3)).explain()
    plan = capsys.readouterr().out
    assert "Arrow" not in plan and "Python" not in plan
    assert plan.count("Exchange") == 1
