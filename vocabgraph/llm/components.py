"""Connected components of an edge list, by alternating star steps.

Each large-star step links the larger neighbours of a node to its smallest one, each
small-star step does the same for the smaller ones. After a number of rounds that grows with
the logarithm of the longest chain, every component is a star around its smallest node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vocabgraph.llm.common import stored


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Edges (a, b) with a > b. Link the larger (or the other smaller) neighbours of each node
    to the smallest of the node and its neighbours."""
    pairs = edges.select(F.col("a").alias("u"), F.col("b").alias("v"))
    if larger:
        pairs = pairs.unionByName(edges.select(F.col("b").alias("u"), F.col("a").alias("v")))
    least = pairs.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("m", "u"))
    joined = pairs.join(least, "u")
    if larger:
        moved = joined.where("v > u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    else:
        moved = joined.select(F.col("v").alias("a"), F.col("m").alias("b")).unionByName(
            least.select(F.col("u").alias("a"), F.col("m").alias("b")))
    return moved.where("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of the links (a, b).

    Null ends and links of a node to itself are ignored; no links give no rows.
    """
    edges = stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        if not state[0]:
            break
        edges = stored(_star(_star(edges, larger=True), larger=False), "edges")
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
