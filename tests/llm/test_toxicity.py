"""The learned lexicon on texts made up for the test; "zorg" and "blat" stand in for insults."""

import random

from heatwatch.llm.toxicity import Lexicon, fold, learn_lexicon, score_texts, without_toxic


def test_learns_terms_exceptions_and_scale(docs_of, spark):
    rng = random.Random(1)
    vocabulary = ["".join(rng.choices("abcdefgh", k=rng.randint(3, 7))) for _ in range(200)]
    rows, labels = [], []
    for i in range(600):
        words, toxic = rng.choices(vocabulary, k=rng.choice([10, 80, 400])), i % 4 == 0
        if toxic:
            words[rng.randrange(len(words))] = rng.choice(["zorg", "Zorgish!", "blatter", "BLAT"])
        elif i % 80 == 1:
            words[3:5] = ["zorg", "valley"]
        rows.append((i, " ".join(words)))
        labels.append((i, int(toxic)))
    # Disguised terms, a harmless phrase, and texts without any words.
    rows += [(1000, "you zоrg"), (1001, "such a b1at"), (1002, "in zorg valley we met"), (1003, None), (1004, ""), (1005, "abc " * 50_000)]
    labels += [(5000, 1), (None, 1), (7, None), (8, 5)]
    docs = docs_of(rows)
    lexicon = learn_lexicon(docs.where("doc_id < 400"), spark.createDataFrame(labels, "doc_id bigint, toxic int"))
    assert set(lexicon.terms) == {fold(x).strip() for x in ("zorg", "blat")}
    scores = {r.doc_id: r.score for r in score_texts(docs, lexicon).collect()}
    assert all((scores[i] >= 0.7) == (i % 4 == 0) for i in range(600))
    assert [scores[i] >= 0.7 for i in range(1000, 1006)] == [True, True, False, False, False, False]
    kept = without_toxic(docs, lexicon, 0.7)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, score in scores.items() if score < 0.7}


def test_without_labels(docs_of, spark):
    labels = spark.createDataFrame([], "doc_id bigint, toxic int")
    lexicon = learn_lexicon(docs_of([(1, "a")]), labels)
    assert lexicon == Lexicon()
    assert 0 <= score_texts(docs_of([(1, "a")]), lexicon).first().score < 0.7
