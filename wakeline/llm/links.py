"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.llm.tables import store


def _state(edges: DataFrame):
    return edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()


def components(links: DataFrame) -> DataFrame:
    """The component of each linked node, from links ``a, b``: rows ``node, root``.

    ``root`` is the component's smallest node. Nodes without a link to another
    node are left out. The links are rewritten into stars by turns of the
    large-star and small-star steps of Kiveris and others (2014): each joins a
    node's links with the smallest node it reaches, so no task gathers a
    component, and the number of turns grows with the logarithm of its size.
    """
    edges = store(
        links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    before = None
    while (now := _state(edges)) != before:
        before = now
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("root"))
        rest = large.join(least, "a").where("b != root").select("b", "root")
        edges = store(least.union(rest).toDF("a", "b").distinct(), "links")
    stars = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return stars.unionByName(stars.select(F.col("root").alias("node"), "root").distinct())
