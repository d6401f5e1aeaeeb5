"""Each stage of the corpus pipeline takes effect and leaves other documents as they are. All texts are made up."""

import random
import tempfile

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")

DOCUMENT = "doc_id bigint, text string, lang string, source string, n_chars bigint"
STAGES = dict(corpus_pipeline.STAGES)


def prose(seed, n=60):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghmnrst", k=rng.randint(3, 9))) for _ in range(n))


ITEM, LINE = prose("item", 30), prose("line", 20)
CLEAN = [(i, prose(i)) for i in range(100)]
ODD = [(None, prose("no id")), (900, None), (901, ""), (902, prose("long", 20_000))]
#: For each stage: documents that it must change or remove, and what stays of them.
CASES = {
    "toxicity": ([(200 + i, f"{prose(200 + i, 20)} zzorglish zzorgling {prose(300 + i, 10)}") for i in range(60)], []),
    "line dedup": ([(200, f"{LINE}\n{prose(200)}"), (201, f"{prose(201)}\n{LINE}"), (202, LINE)], [(200, f"{LINE}\n{prose(200)}"), (201, prose(201))]),
    "near-copy dedup": ([(200 + i, prose(200, 400)) for i in range(5)], [(200, prose(200, 400))]),
    "benchmark decontamination": ([(200, f"{prose(200)} {ITEM} {prose(201)}")], []),
}


@pytest.fixture(scope="module")
def data_dir(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    labels = [(i, 1, int(i >= 200)) for i in [*range(100), *range(200, 260)]]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id int, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def documents(spark, rows):
    return spark.createDataFrame([(i, text, None, "web", None if text is None else len(text)) for i, text in rows], DOCUMENT)


@pytest.mark.parametrize("stage", CASES)
def test_stage(spark, data_dir, stage):
    affected, left = CASES[stage]
    docs = documents(spark, CLEAN + ODD + affected)
    got = STAGES[stage](spark, docs, data_dir)
    # Texts without words are copies of each other.
    odd = [row for row in ODD if stage != "near-copy dedup" or row[0] != 901]
    assert got.schema.names == docs.schema.names
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, documents(spark, CLEAN + odd + left).collect()), key=repr)
    assert STAGES[stage](spark, docs.limit(0), data_dir).count() == 0


def test_mix_takes_all_of_a_single_source(spark, data_dir):
    docs = documents(spark, CLEAN + ODD)
    taken = STAGES["source mix"](spark, docs, data_dir)
    words = sum(len(r.text.split()) for r in taken.collect() if r.text)
    assert abs(words - sum(len(text.split()) for _, text in CLEAN + ODD if text)) <= 60
    assert STAGES["source mix"](spark, docs.limit(0), data_dir).count() == 0
