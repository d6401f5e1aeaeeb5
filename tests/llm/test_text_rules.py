"""Quality measures, mixing, leaks, repeated passages and languages, against plain Python versions."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from heatwatch.llm.language import learn_filters, predict_languages
from heatwatch.llm.leaks import find_leaks
from heatwatch.llm.mixing import mix, mixed_documents
from heatwatch.llm.quality import judge, text_measures, without_frequent_lines
from heatwatch.llm.repeated_text import SHORTEST, chunk_starts, repeated_chunks, without_repeats

ODD = [(900, None), (901, ""), (902, " \n\t"), (903, "one"), (904, "## | 12 <>"), (905, "x y " * 20_000)]


def prose(rng, n, letters="abcdefgh"):
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(n))


def test_measures(docs_of):
    rng = random.Random(2)
    rows = list(ODD)
    for i in range(60):
        parts = [prose(rng, rng.choice([3, 9, 30])) for _ in range(4)]
        rows.append((i, rng.choice(["\n", "\n\n", " # "]).join(rng.choices(parts, k=7)) + rng.choice(["", "\x0b$ é", " z"])))

    def plain(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        often = {w for w, n in Counter(windows).items() if n > 1}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        covered = {k for i, w in enumerate(windows) if w in often for k in range(i, i + 8)}
        return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)

    got = {r.doc_id: tuple(r)[1:] for r in text_measures(docs_of(rows)).collect()}
    assert got == {i: plain(t) for i, t in rows}


def test_boilerplate_depletes(docs_of):
    rng = random.Random(4)
    menu = "\n".join(prose(rng, 12) for _ in range(3))
    rows = [(i, f"{menu}\n{prose(rng, 5 if i < 20 else 60)}") for i in range(40)] + [(i, prose(rng, 60)) for i in range(100, 160)]
    docs = docs_of(rows).withColumn("source", F.when(F.col("doc_id") % 2 == 0, "h"))
    kept = {r.doc_id: r.kept for r in judge(docs).collect()}
    assert kept == {i: i >= 20 for i, _ in rows}
    odd = docs.unionByName(docs.where("doc_id = 30")).unionByName(docs_of(ODD).withColumn("source", F.lit("h")))
    texts = sorted((r.doc_id, r.text) for r in without_frequent_lines(odd).collect())
    assert texts == sorted([(i, t.removeprefix(menu + "\n")) for i, t in [*rows, rows[30]]] + ODD)
    assert {r.doc_id: r.kept for r in judge(odd).collect()} == kept | {i: False for i, _ in ODD}
    assert judge(docs.limit(0)).count() == 0


def test_mix_meets_its_targets(docs_of):
    rng = random.Random(6)
    sizes = {"a": 40, "b": 4000, "c": 2500, None: 900}
    rows = [(i, prose(rng, rng.randint(1, 9))) for i in range(sum(sizes.values()) // 5)] + [(i + 9000, t) for i, t in ODD[:4]]
    names = [s for s, n in sizes.items() for _ in range(n // 5)]
    docs = docs_of(rows).withColumn("source", F.get(F.array(*map(F.lit, names)), F.col("doc_id").cast("int")))
    got = mix(docs).join(docs.select("doc_id", "source"), "doc_id").collect()
    assert len(got) == len(rows)
    total = Counter()
    for r in got:
        total[r.source] += r.size
    weight, full = {"a": 5, "b": 2, "c": 1, None: 5}, set()
    while True:
        open_weight = sum(w for s, w in weight.items() if s not in full)
        level = (sum(total.values()) - sum(3 * total[s] for s in full)) / open_weight
        more = {s for s, w in weight.items() if w * level > 3 * total[s]} | full
        if more == full:
            break
        full = more
    for s in total:
        own = [r for r in got if r.source == s]
        target = 3 * total[s] if s in full else weight[s] * level
        assert {r.source_size for r in own} == {total[s]}
        assert all(r.target == pytest.approx(target) for r in own)
        assert abs(sum(r.copies * r.size for r in own) - target) <= 9
        assert max(r.copies for r in own) <= 3
    want = Counter({r.doc_id: r.copies for r in got if r.copies})
    assert Counter(r.doc_id for r in mixed_documents(docs).collect()) == want
    assert mix(docs.limit(0)).count() == 0


def test_leaks(docs_of, spark):
    rng = random.Random(8)
    items = [(i, prose(rng, rng.randint(12, 50))) for i in range(60)] + [(100, "Short one"), (101, None), (102, "")]
    rows, want = list(ODD), set()
    for i in range(200):
        item, text = rng.choice(items[:60])
        words = text.split()
        kind = i % 4
        if kind == 1:
            words[-1] = "other"  # one sequence less
        if kind == 2:
            words[::4] = ["no"] * len(words[::4])
        if kind != 3:
            rows.append((i, f"{prose(rng, 40)}, {' '.join(words).upper()}! {prose(rng, 30)}"))
        else:
            rows.append((i, prose(rng, 200)))
        if kind == 0 or kind == 1 and len(words) >= 14:
            want.add((i, item))
    rows.append((300, "a short ONE, then"))
    found = find_leaks(docs_of(rows), spark.createDataFrame(items, "item_id bigint, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} >= want | {(300, 100)}
    assert all(r.doc_id == 300 or r.doc_id % 4 < 2 for r in found)
    assert find_leaks(docs_of(rows), spark.createDataFrame([], "item_id bigint, text string")).count() == 0


@pytest.mark.parametrize("kind", ["int", "bigint", "string", "decimal(9,2)"])
def test_leaked_items_keep_the_type_of_their_ids(docs_of, spark, kind):
    text = prose(random.Random(3), 20)
    items = spark.createDataFrame([(7, text), (7, text)], "item_id bigint, text string").withColumn("item_id", F.col("item_id").cast(kind))
    found = find_leaks(docs_of([(1, text)]), items)
    assert found.schema["item_id"].dataType == items.schema["item_id"].dataType
    assert [str(r.item_id).split(".")[0] for r in found.collect()] == ["7", "7"]


def test_repeated_passages(docs_of):
    rng = random.Random(9)
    passage = prose(rng, 70)
    rows = [(i, f"{prose(rng, rng.randint(20, 90))} {passage if i % 3 == 0 else ''} {prose(rng, 50)} é") for i in range(60)]
    got = {r.doc_id: r for r in without_repeats(docs_of(rows + ODD[:5])).collect()}
    assert set(got) == {i for i in range(3, 60, 3)}
    for i, r in got.items():
        text = dict(rows)[i]
        assert r.first_ids[0] == 0 and r.removed_bytes > 0.5 * len(passage)
        assert len(r.text) == len(text) - r.removed_bytes and r.text.endswith(text[-200:])
    assert without_repeats(docs_of([])).count() == 0


def test_passages_of_fifty_words(docs_of):
    rng = random.Random(11)
    passages = [prose(rng, 50) for _ in range(600)]
    rows = [(k * 600 + i, f"{prose(rng, 40)} {passage} {prose(rng, 40)}") for k in range(2) for i, passage in enumerate(passages)]
    got = {r.doc_id - 600: r.removed_bytes for r in without_repeats(docs_of(rows)).collect()}
    assert len(got) >= 0.97 * 600
    assert sum(got.values()) >= 0.75 * sum(len(p.encode()) for p in passages)


def test_passages_without_white_space(docs_of):
    """Made-up text of random Chinese characters."""
    rng = random.Random(12)
    texts = ["".join(chr(rng.randrange(0x4E00, 0x9FA5)) for _ in range(n)) for n in (200, 90, 130, 70, 110)]
    passage, *around = texts
    rows = [(1, around[0] + passage + around[1]), (2, around[2] + passage + around[3])]
    (got,) = without_repeats(docs_of(rows)).collect()
    assert got.doc_id == 2 and got.removed_bytes > 0.7 * len(passage.encode())
    assert got.text.startswith(around[2]) and got.text.endswith(around[3])


def test_languages_of_held_out_texts(docs_of):
    rng = random.Random(10)
    letters = {"xa": "aeioubcd", "xb": "aeioufgh", "xc": "абвгдежз"}
    rows = [(i, prose(rng, rng.choice([8, 100]), letters[lang])) for i, lang in enumerate(sorted(letters) * 60)]
    docs = docs_of(rows + ODD[:5]).withColumn("lang", F.get(F.array(*map(F.lit, sorted(letters))), (F.col("doc_id") % 3).cast("int")))
    filters = learn_filters(docs.where("doc_id < 120"))
    got = {r.doc_id: r for r in predict_languages(docs, filters).collect()}
    assert all(got[i].lang_pred == sorted(letters)[i % 3] for i in range(120, 180))
    assert [got[i].lang_pred for i, _ in ODD[:3]] + [got[904].lang_pred] == ["und"] * 4
    assert all(0 <= r.score <= 1 for r in got.values())


def test_more_than_64_languages(docs_of):
    """Each made-up language has eight letters of its own; the last one has few texts."""
    rng = random.Random(5)
    rows = [(i, prose(rng, 30, [chr(0x4E00 + 8 * (i % 70) + k) for k in range(8)])) for i in range(420) if i % 70 < 69 or i < 140]
    docs = docs_of(rows).withColumn("lang", F.concat(F.lit("x"), F.col("doc_id") % 70))
    got = {r.doc_id: r.lang_pred for r in predict_languages(docs, learn_filters(docs)).collect()}
    assert got == {i: f"x{i % 70}" for i, _ in rows}
    assert predict_languages(docs, learn_filters(docs.limit(0))).where("lang_pred <> 'und'").count() == 0


def test_repeated_chunks_are_all_that_a_dictionary_finds(docs_of):
    rng = random.Random(12)
    passages = [" ".join("".join(rng.choices("abcdefgé", k=rng.randint(2, 8))) for _ in range(60)) for _ in range(40)]
    rows = [(i, "\n".join(rng.sample(passages, 3)) + f" end {rng.random()}") for i in range(80)] + [(500, None), (501, "")]
    seen, want = {}, set()
    for i, text in rows:
        raw = (text or "").encode()
        cuts = chunk_starts(raw)
        for start, end in zip(cuts, cuts[1:]):
            if end - start >= SHORTEST:
                first = seen.setdefault(raw[start:end].strip(), (i, start))
                if first != (i, start):
                    want.add((i, start, end - start, first[0]))
    assert {tuple(r) for r in repeated_chunks(docs_of(rows)).collect()} == want and len(want) > 500
