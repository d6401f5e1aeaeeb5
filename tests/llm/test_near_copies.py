"""Near-copy groups against a brute-force version over all pairs."""

import random
import re

import pytest
import xxhash

from heatwatch.llm.components import connected_components
from heatwatch.llm.near_copies import close_fingerprints, near_copy_groups


def plain_fingerprint(text, n=3):
    words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + n]) for i in range(max(1, len(words) - n + 1))]
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


def plain_components(nodes, links):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def test_groups_match_all_pairs(docs_of):
    rng = random.Random(5)
    words = [f"{a}{b}" for a in ("Ab", "co", "É", "du") for b in ("", "x", "ß", "lo", " n")]
    texts = []
    for _ in range(25):
        base = [rng.choice(words) for _ in range(rng.choice([40, 300, 700]))]
        for _ in range(rng.choice([1, 2, 6])):
            copy = list(base)
            for _ in range(rng.choice([0, 0, 1, 2])):
                copy[rng.randrange(len(copy))] = "changed"
            texts.append(rng.choice(["\n", " ", " \t"]).join(copy))
    texts += [None, "", "  \n", "one", "One", "one two", "a b c d " * 30_000, "a b c d " * 30_000]
    rows = [(i * 7 % 1009, t) for i, t in enumerate(texts)]
    prints = {i: plain_fingerprint(t) for i, t in rows}
    links = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 2]
    want = plain_components(prints, links)
    got = near_copy_groups(docs_of(rows)).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in got} == {i: (f"{prints[i]:016x}", want[i]) for i in prints}
    assert len(set(want.values())) < len(want) - 20


@pytest.mark.parametrize("bits", [1, 2, 3, 5])
def test_close_fingerprints_finds_every_pair(spark, bits):
    rng = random.Random(bits)
    values = {rng.getrandbits(64) for _ in range(30)}
    for v in list(values):
        for _ in range(6):
            values.add(v ^ sum(1 << k for k in rng.sample(range(64), rng.randint(1, bits + 1))))
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    want = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) % (1 << 64)).bit_count() <= bits}
    got = close_fingerprints(spark.createDataFrame([(v,) for v in signed], "fingerprint bigint"), bits).collect()
    assert {tuple(sorted(r)) for r in got} == want and want


def test_repeated_rows_null_ids_and_empty_table(docs_of):
    rows = [(None, "a b c"), (3, "a b c"), (3, "a b c"), (None, "z")]
    got = sorted(((r.doc_id, r.component_id) for r in near_copy_groups(docs_of(rows)).collect()), key=str)
    assert got == [(3, 3), (3, 3), (None, 3), (None, None)]
    assert near_copy_groups(docs_of([])).count() == 0


def test_components_of_chains_stars_and_loops(spark):
    rng = random.Random(1)
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(500, k) for k in range(300, 420)]
    links = chain + star + [(7, 7), (9, 8), (8, 9), (9, 8)] + [(rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(90)]
    rng.shuffle(links)
    want = plain_components({n for link in links for n in link}, links)
    frame = spark.createDataFrame(links + [(None, 5), (6, None)], "a bigint, b bigint")
    assert {r.node: r.root for r in connected_components(frame).collect()} == {n: r for n, r in want.items() if n != r}
