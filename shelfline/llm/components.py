"""Connected components of links between rows, as joins and aggregations over the link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.llm.tables import stored


def _least_neighbours(links: DataFrame) -> DataFrame:
    """Every node's neighbours beside the least node among them and itself (links go both ways)."""
    least = links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return links.join(least, "a")


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node in `links` (a, b); a component's name is its least node.

    Alternates between hanging a node's larger neighbours and its smaller ones under the least of
    them until no link changes, which takes few rounds for any shape. Each round is stored, so
    lineage stays short. Nodes must not be null.
    """
    stars = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _least_neighbours(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        larger = larger.where("a <> b").distinct()
        smaller = _least_neighbours(larger).select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
        stars = stored(smaller.where("a <> b").distinct(), "stars")
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = stars.select(F.col("b").alias("node")).distinct().select("node", F.col("node").alias("component"))
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
