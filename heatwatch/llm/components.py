"""Connected components of a graph given as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatwatch.session import shared_dir


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """The components of linked nodes: ``root``, the smallest member, of every other ``node``.

    Links are undirected; repeated links, links from a node to itself and links with a NULL
    end change nothing. Roots, and nodes without a link to another node, are not listed themselves.

    Alternating large-star and small-star steps (Kiveris et al., 2014) turn every component
    into a star around its smallest node in a logarithmic number of rounds. Each step takes
    minima before it shuffles, so a node with very many links is no hot spot, and each round
    is checkpointed, so a lost executor costs no earlier round.
    """
    shared_dir(links.sparkSession)
    ends = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
    stars, before = ends.distinct().checkpoint(), None
    while (now := _digest(stars)) != before:
        stars, before = _small_star(_large_star(stars)).checkpoint(), now
    return stars


def _digest(stars: DataFrame) -> tuple:
    """Tells whether a round changed the links: their number and the sum of their hashes."""
    hashed = F.xxhash64("node", "root").cast("decimal(38,0)")
    return tuple(stars.agg(F.count(F.lit(1)), F.sum(hashed)).first())


def _large_star(stars: DataFrame) -> DataFrame:
    """Every node links its larger neighbours to the smallest node it knows."""
    both = stars.unionByName(stars.select(F.col("root").alias("node"), F.col("node").alias("root")))
    lowest = both.groupBy("node").agg(F.min("root").alias("low"))
    lowest = lowest.select("node", F.least("node", "low").alias("low"))
    return both.join(lowest, "node").where("root > node").select(F.col("root").alias("node"), F.col("low").alias("root"))


def _small_star(stars: DataFrame) -> DataFrame:
    """Every node links its smaller neighbours, and itself, to the smallest of them."""
    lowest = stars.groupBy("node").agg(F.min("root").alias("low"))
    moved = stars.join(lowest, "node").where("root <> low").select(F.col("root").alias("node"), F.col("low").alias("root"))
    return moved.unionByName(lowest.withColumnRenamed("low", "root")).distinct()
