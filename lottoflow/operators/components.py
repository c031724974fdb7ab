"""Connected components of large graphs, by alternating star contractions.

A star step links every node's neighbours to the smallest node among them. Alternating it
over larger and smaller neighbours turns each component into a star around its smallest
node; the number of steps grows with the logarithm of the longest chain. Neighbours are
reduced to their minimum before any shuffle and never gathered, so a node may have any
number of links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lottoflow.session import checkpoint_root


def _larger_to_smallest(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest of the node and its neighbours."""
    both = edges.select("u", "v").union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    low = both.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
    return both.join(low, "u").where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()


def _smaller_to_smallest(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of these neighbours."""
    low = edges.groupBy("u").agg(F.min("v").alias("low"))
    others = edges.join(low, "u").where("v > low").select(F.col("v").alias("u"), F.col("low").alias("v"))
    return others.union(low.select("u", F.col("low").alias("v"))).distinct()


def _all_stars(links: DataFrame) -> bool:
    """Whether every node has links to one smaller node only, which itself has none."""
    ends = links.select("u", "v").union(links.select(F.col("v").alias("u"), "v"))
    apart = ends.groupBy("u").agg((F.min("v") < F.max("v")).alias("apart"))
    return not apart.agg(F.max("apart")).first()[0]


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """Label every node of ``edges`` with the smallest node of its component.

    Edges with a NULL end are ignored; an edge from a node to itself only makes the node
    known. Runs until every component is a star. Returns ``node, label``.
    """
    checkpoint_root(edges.sparkSession)
    pairs = edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where(
        F.col(a).isNotNull() & F.col(b).isNotNull()
    )
    pairs = pairs.distinct().checkpoint()
    links = pairs.where("u > v")
    while not _all_stars(links):
        links = _smaller_to_smallest(_larger_to_smallest(links)).checkpoint()
    nodes = pairs.select(F.col("v").alias("node"))
    alone = nodes.union(pairs.select("u")).distinct().join(links.select(F.col("u").alias("node")), "node", "left_anti")
    return links.select(F.col("u").alias("node"), F.col("v").alias("label")).union(
        alone.select("node", F.col("node").alias("label"))
    )


def bipartite_components(edges: DataFrame, node: str, via: str) -> DataFrame:
    """Label every ``node`` with the smallest node reachable through shared ``via`` values.

    ``edges`` holds (node, via) pairs; pairs with a NULL are ignored. Every node is linked
    to the smallest node of each of its ``via`` values. Returns ``node, label``.
    """
    e = edges.select(F.col(node).alias("a"), F.col(via).alias("via")).where("a IS NOT NULL AND via IS NOT NULL")
    low = e.groupBy("via").agg(F.min("a").alias("b"))
    found = connected_components(e.join(low, "via"), "a", "b")
    return found.select(F.col("node").alias(node), "label")
