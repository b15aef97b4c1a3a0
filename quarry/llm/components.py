"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import checkpoint


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links(a, b)``; the component is its least node.

    Two steps alternate until nothing changes: every node hands its larger neighbours, then
    its smaller ones, to the least node it knows. The number of links never grows, chains
    shorten by half or more each time, and a node with very many neighbours is aggregated
    before the shuffle. Nodes are longs; nulls, loops and repeated links are ignored.
    """
    links = links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links, before = checkpoint(links.distinct()), None
    while True:
        links = checkpoint(_to_least(_to_least(links, larger=True), larger=False))
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)


def _to_least(links: DataFrame, larger: bool) -> DataFrame:
    """Link each node's larger (or smaller) neighbours to the least node among them and it."""
    around = links
    if larger:
        around = links.union(links.select("b", "a"))
    least = around.groupBy("a").agg(F.min("b").alias("least"))
    moved = around.join(least, "a")
    if larger:
        out = moved.filter("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b"))
    else:
        out = moved.select(F.col("b").alias("a"), F.col("least").alias("b")).union(
            least.select("a", F.col("least").alias("b"))
        )
    return out.filter("a != b").distinct()
