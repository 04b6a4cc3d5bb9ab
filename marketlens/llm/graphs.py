"""Roots of forests and connected components, without a hub's edges meeting in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.tables import stored


def forest_roots(parents: DataFrame) -> DataFrame:
    """Root of each node of a forest (``node``, ``parent``) that has a parent: columns ``node`` and ``root``.

    Every round looks up the parent of what a node points at, which doubles the way that is
    done, so the rounds grow with the logarithm of the depth. Each is one join.
    """
    ahead = parents.select("node", F.col("parent").alias("root"))
    while True:
        further = ahead.select(F.col("node").alias("root"), F.col("root").alias("further"))
        joined = stored(ahead.join(further, "root", "left"), "forest")
        ahead = joined.select("node", F.coalesce("further", "root").alias("root"))
        if joined.where("further IS NOT NULL").isEmpty():
            return ahead


def components(edges: DataFrame) -> DataFrame:
    """Least node reachable from each node of ``edges`` (``a``, ``b``): columns ``node`` and ``root``.

    Alternates two steps that both keep the components: every node hands its larger
    neighbours, then its smaller ones, to the least node it knows. The rounds end when
    all edges point at a root, after about the logarithm of the longest path. Each
    round is one minimum per node and a join, and is stored, so lineage stays short.
    """
    links = edges.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct()
    before = None
    while True:
        both = links.union(links.select("root", "node"))
        least = both.groupBy("node").agg(F.min("root").alias("least"))
        large = (
            both.join(least, "node").where("root > node")
            .select(F.col("root").alias("node"), F.least("least", "node").alias("root")).distinct()
        )
        least = large.groupBy("node").agg(F.min("root").alias("least"))
        small = large.join(least, "node").where("root != least").select(F.col("root").alias("node"), F.col("least").alias("root"))
        links = stored(small.union(least).distinct(), "component-links")
        now = tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first())
        if now == before:
            return links.union(links.select("root", "root").distinct()).toDF("node", "root")
        before = now
