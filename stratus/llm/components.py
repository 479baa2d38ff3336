"""Connected components of a graph of any size, by contracting it to stars.

Each round links every neighbour of a node to the smallest node near it, first
for the larger neighbours and then for the smaller ones.  Components stay as
they are while their diameter shrinks, until each is a star around its smallest
node.  Every round is saved to the shared folder, so a lost executor repeats one
round at most, and no neighbourhood is ever collected: a node only needs the
minimum over its neighbours, which is combined within tasks first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.llm.storage import saved


def _towards_minimum(links: DataFrame, moved: str) -> DataFrame:
    """Link the neighbours ``b`` of each ``a`` that satisfy ``moved`` to the least node around ``a``."""
    least = links.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    return links.join(least, "a").where(moved).select(F.col("b").alias("a"), F.col("least").alias("b"))


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for the nodes of ``edges`` (a, b); a component is named by its smallest node.

    Edges from a node to itself and edges with a NULL end say nothing and are
    left out, as are nodes that have no other edge.
    """

    def tidy(links: DataFrame) -> DataFrame:
        return saved(links.where("a > b").distinct(), "component_links")

    def state(links: DataFrame) -> tuple:
        return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    links = tidy(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b"))
    before, now = None, state(links)
    while now != before:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = saved(_towards_minimum(both, "b > a").where("a > b").distinct(), "component_links")
        # Only smaller neighbours are left on side b; each node also joins the least of them itself.
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = tidy(small.unionByName(least.select("a", F.col("least").alias("b"))))
        before, now = now, state(links)
    roots = links.select(F.col("b").alias("node")).distinct().select("node", F.col("node").alias("component"))
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
