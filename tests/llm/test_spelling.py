"""Spelling variants against a comparison of all pairs of words."""

import random
from collections import Counter

import pytest

from heatwatch.llm.spelling import spelling_variants


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    same = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[same + (len(a) == len(b)) :] == b[same + 1 :]


def plain_variants(words, fewest_chars=6, fewest=5, times=5):
    counts = {w: n for w, n in Counter(w for w in words if w is not None).items() if n >= fewest and len(w) >= fewest_chars}
    near = {w: [x for x in counts if one_edit(w, x)] for w in counts}
    forms = {}
    for w, others in near.items():
        most = min(others, key=lambda x: (-counts[x], x), default=None)
        if most and counts[most] >= times * counts[w]:
            forms[w] = most
    out = set()
    for w, n in counts.items():
        root = w
        while root in forms:
            root = forms[root]
        out.add((w, forms.get(w), root, n, len(near[w]), counts.get(forms.get(w))))
    return out


def rows_of(frame):
    return [tuple(r) for r in frame.select("word", "form", "root", "n", "n_near", "form_n").collect()]


def test_same_as_all_pairs(spark):
    rng = random.Random(4)
    letters, words = "abcdeéß", []
    for _ in range(40):
        word = "".join(rng.choices(letters, k=rng.randint(5, 12)))
        words += [word] * rng.choice([5, 200, 1500])
        for _ in range(12):
            at, kind = rng.randrange(len(word)), rng.randrange(3)
            word = word[:at] + ("" if kind == 0 else rng.choice(letters)) + word[at + (kind != 1) :]
            words += [word] * rng.choice([4, 5, 6, 30, 31])
    words += ["aaaaaa"] * 5 + ["aaaaaaa"] * 25 + ["aaaaaaaa"] * 125 + ["ababab"] * 7 + ["bababa"] * 7 + ["ababaa"] * 7 + [None, "", "x" * 5000] * 6 + ["x" * 4999] * 40
    frame = spark.createDataFrame([(w, 1, "x") for w in words], "word string, n int, near string")
    got, want = rows_of(spelling_variants(frame)), plain_variants(words)
    assert len(got) == len(set(got)) and set(got) == want
    assert sum(x[1] is not None for x in want) > 100 and any(x[1] not in (None, x[2]) for x in want)


def test_empty_table_and_limits(spark):
    frame = spark.createDataFrame([], "word string")
    assert spelling_variants(frame).count() == 0
    with pytest.raises(ValueError):
        spelling_variants(frame, fewest_chars=3)
