"""Quality ranking; all texts but those of the stored tables are made up for the test."""

import random

import numpy as np
from pyspark.sql import functions as F

from heatwatch.llm.jobs import document_preferences
from heatwatch.llm.preference import fit_preferences, learn_ranking, measures, rank_labelled, score_quality


def text_of(rng, good):
    words = ["".join(rng.choices("abcdefghijklmno", k=rng.randint(2, 9))) for _ in range(rng.randint(30, 300))]
    return " ".join(words) + "." if good else " ".join(w + rng.choice(["###", "$$", "%"]) for w in words)


def test_weights_minimise_the_loss():
    rng = np.random.default_rng(0)
    rows = rng.normal(size=(500, 3)) + [0.5, 0, -0.2]

    def loss(weights):
        return np.log1p(np.exp(-rows @ weights)).mean() + 0.0005 * weights @ weights

    weights = fit_preferences(rows)
    assert all(loss(weights) < loss(weights + step) for step in np.vstack((np.eye(3), -np.eye(3))) * 0.01)


def test_ranks_unseen_texts(docs_of, spark):
    rng = random.Random(1)
    rows = [(i, text_of(rng, i % 3 > 0)) for i in range(300)]
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(200)] * 2 + [(None, 1), (5, None), (7, 9)], "doc_id bigint, quality int")
    odd = [(900, None), (901, ""), (902, "word " * 200_000), (None, "No id."), (3, rows[3][1])]
    docs = docs_of(rows + odd)
    ranking = learn_ranking(docs, labels)
    scores = score_quality(docs, ranking).collect()
    assert len(scores) == 305 and all(0 <= r.score <= 1 for r in scores)
    assert sum((r.score >= 0.5) == (r.doc_id % 3 > 0) for r in scores if r.doc_id is not None and 200 <= r.doc_id < 300) >= 98


def test_one_kind_of_label_and_empty_tables(docs_of, spark):
    docs, labels = docs_of([(1, "a b"), (2, None)]), spark.createDataFrame([(1, 1)], "doc_id bigint, quality int")
    for ranking in (learn_ranking(docs, labels), learn_ranking(docs_of([]), labels), learn_ranking(docs, labels.where("false"))):
        assert [r.score for r in score_quality(docs, ranking).collect()] == [0.5, 0.5]
        assert score_quality(docs_of([]), ranking).count() == 0


def test_threshold_keeps_the_labelled_share():
    rng = np.random.default_rng(3)
    rows = np.tile(rng.normal(size=(400, 1)), (1, len(measures(""))))
    labels = (rows[:, 0] + rng.normal(size=400) > 0.8).astype(int)
    ranking = rank_labelled(rows, labels)
    assert abs((ranking.scores(rows) >= 0.5).sum() - labels.sum()) <= 1


def test_learns_from_every_label(docs_of, spark):
    rng = random.Random(4)
    texts = [" ".join(rng.choices(["abc", "de", "f.", "G", "1"], k=rng.randint(1, 12))) for _ in range(30_000)]
    labels = [int(text.count("G") + rng.random() > 1.5) for text in texts]
    got = learn_ranking(docs_of(list(enumerate(texts))), spark.createDataFrame(list(enumerate(labels)), "doc_id bigint, quality int"))
    want = rank_labelled(np.array([measures(text) for text in texts]), np.array(labels))
    for name in ("middle", "spread", "weights", "threshold"):
        assert np.allclose(getattr(got, name), getattr(want, name), atol=1e-6), name


def test_stored_documents(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", "quality")
    judged = document_preferences(spark, data_dir).where("held_out").join(labels, "doc_id")
    assert judged.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0] > 0.95
