"""Connected components of links held in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .shared import BROADCAST_ROWS, shared_table, small_side


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); a component is named by its smallest node.

    Nodes are linked over to the smallest one in reach, first from above and then from below, until nothing
    changes; a chain of n links takes about log n rounds.  Each round starts from written files.
    """
    links = shared_table(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                         .where("a <> b").distinct(), "links")
    few = F.broadcast if 2 * links.count() <= BROADCAST_ROWS else lambda df: df     # rounds never add links
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        least = few(both.groupBy("a").agg(F.least("a", F.min("b")).alias("m")))
        up = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = few(up.groupBy("a").agg(F.min("b").alias("m")))
        down = up.join(least, "a")
        links = shared_table(down.select(F.col("b").alias("a"), F.col("m").alias("b"))
                             .union(down.select("a", F.col("m").alias("b"))).where("a <> b").distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct())
        before = now


def join_groups(groups: DataFrame, links: DataFrame) -> DataFrame:
    """Components (node, component) after adding ``links`` (a, b) to those known; only whole groups are linked anew."""
    ends = links.select("a", "b", F.explode(F.array("a", "b")).alias("node")).join(small_side(groups), "node", "left")
    ends = ends.withColumn("component", F.coalesce("component", "node"))
    between = ends.groupBy("a", "b").agg(F.max("component").alias("x"), F.min("component").alias("y"))
    roots = components(between.select(F.col("x").alias("a"), F.col("y").alias("b")))
    known = groups.union(ends.select("node", "component")).distinct()
    return known.join(small_side(roots.select(F.col("node").alias("component"), F.col("component").alias("root"))), "component", "left").select(
        "node", F.coalesce("root", "component").alias("component"))
