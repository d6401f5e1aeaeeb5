"""Quality rules for documents: measures of the text, and lines that a host repeats.

Lines that stand in many documents of one host are menus, notices and the like. They are
found by counting, for each hashed line, the host's documents that have it. A document that
loses most of its words with them is rejected. All of it is built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heatwatch.llm.line_copies import once, without_lines

WHITE = " \t\n\x0b\f\r"
WINDOW = 8
#: A line is boilerplate if it is in more than this share of a host's documents, and in so many at least.
LINE_SHARE, LINE_DOCUMENTS = 0.02, 10
#: A document is depleted if less than this share of its words is left.
LEAST_LEFT = 0.3


def _words(text: Column) -> Column:
    """The words between ASCII white space."""
    trimmed = F.trim(text, F.lit(WHITE))
    return F.when(F.coalesce(trimmed, F.lit("")) == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))


def _in_repeated_windows(hashes: Column) -> Column:
    """How many words lie in windows of ``WINDOW`` words that occur more than once."""
    starts = F.when(F.size(hashes) >= WINDOW, F.sequence(F.lit(0), F.size(hashes) - WINDOW)).otherwise(F.array().cast("array<int>"))
    windows = F.transform(starts, lambda i: F.xxhash64(*(F.get(hashes, i + k) for k in range(WINDOW))))

    def repeated(ordered: Column) -> Column:
        """Starts of the windows whose hash a neighbour in hash order shares, in text order."""

        def shared(w: Column, k: Column) -> Column:
            same = [F.coalesce(F.get(ordered, k + step)["hash"] == w["hash"], F.lit(False)) for step in (-1, 1)]
            return same[0] | same[1]

        return F.array_sort(F.transform(F.filter(ordered, shared), lambda w: w["start"]))

    def covered(found: Column) -> Column:
        new = F.transform(found, lambda start, k: F.least(F.lit(WINDOW), F.coalesce(F.get(found, k + 1) - start, F.lit(WINDOW))))
        return F.aggregate(new, F.lit(0).cast("bigint"), lambda total, n: total + n)

    def total(found: Column) -> Column:
        placed = F.transform(found, lambda w, i: F.struct(w.alias("hash"), i.alias("start")))
        # Most texts repeat no window, and need no sorting.
        return F.when(F.size(F.array_distinct(found)) == F.size(found), 0).otherwise(once(once(F.sort_array(placed), repeated), covered))

    return once(windows, total)


def text_measures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts of every row's text, all 0 for NULL:

    ``n_words``; ``word_chars``, their characters; ``n_symbols``, characters of ``#*$%&|<>``;
    ``n_dup_lines``, lines with a word that equal an earlier line; ``n_repeat_words``, words
    in sequences of eight that occur more than once in the text.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.trim(line, F.lit(WHITE)) != "")
    hashes = F.transform(_words(text), lambda word: F.xxhash64(word))
    counts = once(hashes, lambda h: F.struct(F.size(h).alias("words"), _in_repeated_windows(h).alias("repeated")))
    measured = docs.select(
        F.col(id_col),
        counts.alias("counts"),
        (F.length(text) - F.regexp_count(text, F.lit(r"[\x20\x09-\x0D]"))).cast("bigint").alias("word_chars"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("bigint").alias("n_symbols"),
        once(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("bigint").alias("n_dup_lines"),
    )
    n_words = F.col("counts.words").cast("bigint").alias("n_words")
    return measured.select(id_col, n_words, "word_chars", "n_symbols", "n_dup_lines", F.col("counts.repeated").alias("n_repeat_words"))


def frequent_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source") -> DataFrame:
    """``id_col``; ``places``, positions (from 0) of lines that too many of the host's documents have;
    and ``n_boilerplate``, the words in them.

    Case, digits and white space around a line make no difference. NULL is a host of its own.
    Documents without such lines, and rows with a NULL id, are not listed. Rows with the same
    id count as one document.
    """
    rows = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(host_col).alias("host"), F.split(text_col, "\n").alias("lines"))
    plain = rows.withColumn("lines", F.transform("lines", lambda line: F.lower(F.trim(line, F.lit(WHITE)))))

    def key(line: Column) -> Column:
        return F.xxhash64(F.col("host").isNull(), "host", F.translate(line, "123456789", "000000000"))

    worded = F.filter("lines", lambda line: line != "")
    counts = plain.select("host", F.explode(F.array_distinct(F.transform(worded, key))).alias("line")).groupBy("line")
    counts = counts.agg(F.count(F.lit(1)).alias("n"), F.first("host").alias("host")).where(F.col("n") >= LINE_DOCUMENTS)
    hosts = docs.groupBy(F.col(host_col).alias("of")).agg(F.count(F.lit(1)).alias("documents"))
    frequent = counts.join(hosts, F.col("host").eqNullSafe(F.col("of"))).where(F.col("n") > LINE_SHARE * F.col("documents")).select("line")
    placed = F.transform("lines", lambda line, k: F.struct(F.when(line != "", key(line)).alias("line"), k.alias("place"), F.size(F.split(line, r"[\x20\x09-\x0D]+")).alias("words")))
    own = plain.select("id", F.explode(F.filter(placed, lambda x: x["line"].isNotNull())).alias("own"))
    found = own.select("id", "own.*").join(frequent, "line").groupBy(F.col("id").alias(id_col)).agg(F.collect_set(F.struct("place", "words")).alias("found"))
    words = F.aggregate("found.words", F.lit(0).cast("bigint"), lambda total, n: total + n)
    return found.select(id_col, F.col("found.place").alias("places"), words.alias("n_boilerplate"))


def without_frequent_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source") -> DataFrame:
    """The documents, all columns kept, with ``text_col`` without the lines that ``frequent_lines`` finds."""
    found = frequent_lines(docs, id_col, text_col, host_col).select(F.col(id_col).alias("_id"), F.col("places").alias("_places"))
    shorter = docs.join(found, F.col(id_col) == F.col("_id"), "left").withColumn(text_col, without_lines(F.col(text_col), F.col("_places")))
    return shorter.select(*docs.columns)


def judge(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source") -> DataFrame:
    """Every row's measures, ``n_boilerplate``, ``base_failed`` and ``kept``.

    A text fails the base rules with fewer than 20 words, or more than 30 in 100 words in
    repeated sequences. It is kept if it passes them and is not depleted: at least
    ``LEAST_LEFT`` of its words are left without its host's boilerplate.
    """
    lines = frequent_lines(docs, id_col, text_col, host_col).select(id_col, "n_boilerplate")
    both = text_measures(docs, id_col, text_col).join(lines, id_col, "left")
    both = both.withColumn("n_boilerplate", F.coalesce("n_boilerplate", F.lit(0)))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    left = F.col("n_words") - F.col("n_boilerplate") >= LEAST_LEFT * F.col("n_words")
    return both.withColumn("base_failed", failed).withColumn("kept", ~failed & left)
