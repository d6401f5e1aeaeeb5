"""Groups spelling variants of words: near words one of which is far more frequent.

Two words are near if one inserted, deleted or replaced character turns one into the other.
Such an edit leaves at least one of two disjoint bigrams of a word intact. So each word picks
two disjoint bigrams that few words have, its pivots, and looks them up among the rarest
bigrams of the other words; rare bigrams meet few words. An intact bigram moves by one place
at most, and only if the lengths differ, which is part of the key. The exact distance decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heatwatch.session import shared_dir

#: One edit breaks two neighbouring bigrams at most, so near words share one of their three rarest.
PREFIX = 3
#: Three bigrams can be told apart from their neighbours only in words of so many characters.
SHORTEST = 4


def word_counts(words: DataFrame, word_col: str = "word", fewest_chars: int = 6, fewest: int = 5) -> DataFrame:
    """``word`` and ``n``, how many rows have it, of words that are long and frequent enough."""
    long = words.select(F.col(word_col).alias("word")).where(F.char_length("word") >= fewest_chars)
    return long.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= fewest)


def _bigrams(words: DataFrame) -> DataFrame:
    """A row for each bigram of each word: ``word``, ``n``, ``gram`` and its position ``at``."""
    places = F.explode(F.sequence(F.lit(1), F.char_length("word") - 1)).alias("at")
    return words.select("word", "n", places).withColumn("gram", F.substring("word", F.col("at"), F.lit(2)))


def _pivots(rarest: Column) -> Column:
    """The two bigrams of least total frequency that do not overlap.

    Dynamic programming over the positions: the best pair that ends with a bigram is that
    bigram with the rarest one that ends before it.
    """

    def best_ending_with(last: Column) -> Column:
        before = F.array_min(F.filter(rarest, lambda other: other["at"] <= last["at"] - 2))
        return F.when(before.isNotNull(), F.struct((before["words"] + last["words"]).alias("cost"), F.array(before, last).alias("pair")))

    return F.array_min(F.transform(rarest, best_ending_with))["pair"]


def _signatures(words: DataFrame) -> DataFrame:
    """``word``, ``n``, ``length``, the rarest bigrams (``prefix``), the two ``pivots`` and ``last``, the order of the prefix's end."""
    grams = _bigrams(words)
    # There are no more bigrams than pairs of letters, however many words there are.
    common = grams.groupBy("gram").agg(F.count(F.lit(1)).alias("words"))
    ordered = F.sort_array(F.collect_list(F.struct("words", "gram", "at"))).alias("grams")
    listed = grams.join(common, "gram").groupBy("word", "n").agg(ordered)
    end = F.col("grams")[PREFIX - 1]
    listed = listed.withColumn("last", F.struct(end["words"].alias("words"), end["gram"].alias("gram")))
    # Repeats of the last bigram belong to the prefix, as an edit can change their order.
    within = F.filter("grams", lambda g: F.struct(g["words"].alias("words"), g["gram"].alias("gram")) <= F.col("last"))
    listed = listed.withColumn("prefix", within)
    return listed.select("word", "n", F.char_length("word").alias("length"), "prefix", _pivots(F.slice("grams", 1, PREFIX)).alias("pivots"), "last")


def near_words(words: DataFrame) -> DataFrame:
    """All near pairs of distinct words, in both directions: ``word``, ``n``, ``near`` and ``near_n``.

    ``words`` has ``word`` and ``n``, each word once, with at least ``SHORTEST`` characters.
    """
    shared_dir(words.sparkSession)
    signed = _signatures(words).checkpoint()
    index = signed.select(F.col("word").alias("near"), F.col("n").alias("near_n"), F.col("last").alias("near_last"), "length", F.explode("prefix").alias("g"))
    index = index.select("near", "near_n", "near_last", "length", "g.gram", "g.at")
    # A bigram behind the edit moves with the length, one before it stays.
    moves = F.array(*(F.struct(F.lit(longer).alias("longer"), F.lit(moved).alias("moved")) for longer, moved in [(0, 0), (1, 0), (1, 1), (-1, 0), (-1, -1)]))
    asked = signed.select("word", "n", "last", "length", F.explode("pivots").alias("g")).withColumn("m", F.explode(moves))
    asked = asked.select("word", "n", "last", (F.col("length") + F.col("m.longer")).alias("length"), "g.gram", (F.col("g.at") + F.col("m.moved")).alias("at"))
    # Of two near words, the one whose prefix ends first in the order finds a pivot in the other's prefix.
    met = asked.join(index, ["gram", "at", "length"]).where("last <= near_last and word <> near")
    found = met.where(F.levenshtein("word", "near", 1) == 1).select("word", "n", "near", "near_n")
    return found.unionByName(found.select(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n"))).distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of the chain of forms that starts at the word.

    Each round doubles the length of the chains followed. Counts grow along a chain by a
    factor, so chains are short.
    """
    roots = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        followed = roots.join(further, "root", "left").checkpoint()
        roots = followed.select("word", F.coalesce("further", "root").alias("root"))
        if followed.where("further is not null").isEmpty():
            return roots


def spelling_variants(words: DataFrame, word_col: str = "word", fewest_chars: int = 6, fewest: int = 5, times: int = 5) -> DataFrame:
    """One row for each distinct word: ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.

    ``words`` has a row for each occurrence. Words with fewer than ``fewest_chars`` characters
    or ``fewest`` occurrences (``n``) are left out, as are NULLs. A word's ``form`` is the most
    frequent of its ``n_near`` near words (of equally frequent ones, the first in code-point
    order) if that is at least ``times`` as frequent as the word, else NULL. ``root`` is the
    last word that forms lead to, or the word itself. An empty table gives no rows.
    """
    if fewest_chars < SHORTEST or times < 2:
        raise ValueError(f"words need at least {SHORTEST} characters, and forms twice the occurrences")
    shared_dir(words.sparkSession)
    counted = word_counts(words, word_col, fewest_chars, fewest).checkpoint()
    nearest = F.min(F.struct((-F.col("near_n")).alias("order"), F.col("near").alias("form"))).alias("most")
    near = near_words(counted).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), nearest)
    joined = counted.join(near, "word", "left")
    has_form = -F.col("most.order") >= times * F.col("n")
    formed = joined.select(
        "word", F.when(has_form, F.col("most.form")).alias("form"), "n", F.coalesce("n_near", F.lit(0).cast("bigint")).alias("n_near"), F.when(has_form, -F.col("most.order")).alias("form_n")
    ).checkpoint()
    roots = _roots(formed.where("form is not null").select("word", "form"))
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
