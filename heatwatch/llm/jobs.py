"""The operators applied to stored tables, each a function of (session, data folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatwatch.llm import language, leaks, line_copies, main_text, mixing, near_copies, preference, quality, repeated_text, toxicity
from heatwatch.sources.tables import read_table

#: Texts that score at least this are toxic.
TOXIC = 0.7
#: Texts that score at least this are good.
GOOD = 0.5


def _fold_of(folds: int):
    """Splits documents for learning and testing by a checksum of their ids."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def document_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's fingerprint and the group of near-copies it belongs to."""
    return near_copies.near_copy_groups(read_table(spark, data_dir, "documents"))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix with weighted sources takes."""
    mixed = mixing.mix(read_table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def learned_lexicon(docs: DataFrame, labels: DataFrame) -> toxicity.Lexicon:
    """A lexicon from two thirds of the labels; the others are for testing it."""
    return toxicity.learn_lexicon(docs, labels.where(_fold_of(3) != 1))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's toxicity, by a lexicon learned from two thirds of the labels."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    lexicon = learned_lexicon(docs, labels)
    scores = toxicity.score_texts(docs, lexicon)
    return scores.select("doc_id", (_fold_of(3) == 1).alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"))


def document_preferences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's quality, by a ranking learned from two thirds of the labels."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    ranking = preference.learn_ranking(docs, labels.where(_fold_of(3) != 1))
    scores = preference.score_quality(docs, ranking)
    return scores.select("doc_id", (_fold_of(3) == 1).alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The benchmark items that documents contain."""
    return leaks.find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def distinct_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's text without lines that copy an earlier line of any document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    both = docs.join(line_copies.repeated_lines(docs), "doc_id", "left")
    removed = F.when(F.col("places").isNull(), 0).otherwise(F.size("places")).alias("n_removed")
    return both.select("doc_id", removed, line_copies.without_lines(F.col("text"), F.col("places")).alias("text"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's measures, and whether the quality rules keep it."""
    return quality.judge(read_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's language, learned from four fifths of the documents."""
    docs = read_table(spark, data_dir, "documents")
    filters = language.learn_filters(docs.where(_fold_of(5) != 0))
    return language.predict_languages(docs, filters).select("doc_id", (_fold_of(5) == 0).alias("held_out"), "lang_pred", "score")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that repeat passages of other documents, without these passages."""
    return repeated_text.without_repeats(read_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each web page's main text."""
    pages = read_table(spark, data_dir, "pages")
    texts = main_text.extract_main_text(pages.select(F.struct("page_id", "url").alias("page"), "html"), "page")
    return texts.select("page.*", "text", F.length("text").cast("bigint").alias("n_chars"))
