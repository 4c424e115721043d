"""Connected components of a graph given as links, by alternating star contractions.

Every round points each node's larger neighbours at the smallest node it sees, then does
the same for the smaller ones (Kiveris et al., 2014). Links turn into stars around the
smallest node of each component in a few rounds. No step gathers a component or the
neighbours of a hub: what a hub learns is joined to its links with ``lookup_join``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signup_analytics.operators.skew import lookup_join
from signup_analytics.sources.workspace import stored


def with_least(links: DataFrame, node: str, near: str, name: str) -> DataFrame:
    """``links`` with the smallest ``near`` of each ``node`` as ``name``, however often a node occurs."""
    least = links.groupBy(node).agg(F.min(near).alias(name), F.count(F.lit(1)).alias("__rows"))
    total = links.agg(F.count(F.lit(1))).scalar()
    return lookup_join(links, least, node, rows_column="__rows", total=total)


def _contract(links: DataFrame) -> DataFrame:
    """One round over ``links`` with ``high`` > ``low``."""
    both = links.select(F.col("high").alias("node"), F.col("low").alias("near")).union(
        links.select(F.col("low").alias("node"), F.col("high").alias("near"))
    )
    seen = with_least(both, "node", "near", "least").where("near > node")
    large = seen.select(F.col("near").alias("high"), F.least("node", "least").alias("low")).distinct()
    rooted = with_least(large, "high", "low", "root")
    # Both ends of a link now point at the root.
    pointed = [F.struct(F.col(end).alias("high"), F.col("root").alias("low")) for end in ("high", "low")]
    return rooted.select(F.inline(F.array(*pointed))).where("high > low").distinct()


def _unsettled(links: DataFrame) -> DataFrame:
    """Nodes that have two smaller neighbours, or smaller and larger ones: none once all links are stars."""
    ends = [
        F.struct(F.col("high").alias("node"), F.lit(1).alias("below"), F.lit(0).alias("above")),
        F.struct(F.col("low").alias("node"), F.lit(0).alias("below"), F.lit(1).alias("above")),
    ]
    counts = links.select(F.inline(F.array(*ends))).groupBy("node").agg(F.sum("below").alias("below"), F.max("above").alias("above"))
    return counts.where("below > 1 or (below = 1 and above = 1)")


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest node, for every node that is not the smallest.

    ``links`` has two columns of one type; direction, repeats and links of a node to itself
    do not matter, and links with a null are left out. Every round is written to the
    checkpoint folder, so its cost does not depend on the rounds before. Links that are stars
    around the smallest nodes already take no round at all.
    """
    a, b = (F.col(name) for name in links.columns)
    edges = links.where(a != b).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct()
    while True:
        edges = stored(edges, "components")
        if _unsettled(edges).isEmpty():
            return edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
        edges = _contract(edges)
