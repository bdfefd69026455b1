"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node, component`` for every node of ``links``; a component is named by its smallest node.

    Alternates two steps until nothing changes: every node's larger neighbours are linked to the
    smallest node it knows, then every node's smaller neighbours are. Each step keeps the
    components and leaves at most as many links as before, so chains of any length collapse in
    few steps and no component is ever gathered in one place. Every step is checkpointed to the
    session's shared checkpoint folder. Rows with a null end and links of a node to itself are
    ignored; repeated links count once. No links give an empty result.
    """
    stars = (
        links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
        .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("high") != F.col("low")))
        .distinct()
        .checkpoint()
    )
    before = None
    while True:
        both = stars.union(stars.select(F.col("low").alias("high"), F.col("high").alias("low")))
        stars = _link_to_smallest(both.toDF("node", "neighbour"), larger=True)
        stars = _link_to_smallest(stars.toDF("node", "neighbour"), larger=False).checkpoint()
        after = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if after == before:
            break
        before = after
    roots = stars.select(F.col("low").alias("node")).distinct()
    return stars.toDF("node", "component").union(roots.select("node", F.col("node").alias("component")))


def _link_to_smallest(edges: DataFrame, larger: bool) -> DataFrame:
    """Link each node's neighbours on one side to the smallest of the node and its neighbours."""
    smallest = edges.groupBy("node").agg(F.min("neighbour").alias("smallest"))
    smallest = smallest.select("node", F.least("node", "smallest").alias("smallest"))
    moved = edges.join(smallest, "node")
    if larger:
        moved = moved.where(F.col("neighbour") > F.col("node")).select("neighbour", "smallest")
    else:
        own = smallest.select("node", "smallest")
        moved = moved.select("neighbour", "smallest").union(own)
    moved = moved.toDF("high", "low")
    return moved.where(F.col("high") != F.col("low")).distinct()
