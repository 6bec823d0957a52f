"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statline.session import stage, unstage


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """The smallest reachable id of every node: links(a, b) -> members(node, component).

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to its smallest one, then its smaller neighbours.  Each step
    is a partial minimum and a join on the node, so a hub with many links is
    combined before the shuffle and its rows can be split by Spark; the
    number of steps grows with the logarithm of the longest chain.  Each
    step's links are written to the shared checkpoint folder, so a lost
    executor costs one step.  A node without a link doesn't appear.  Links
    may repeat, in either direction; nulls and links of a node with itself
    are left out.
    """
    edges = stage(spark, links.select("a", "b").where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        larger = (both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")))
        stars = stage(spark, larger.distinct(), "stars")

        lowest = stars.groupBy("a").agg(F.min("b").alias("low"))
        smaller = (stars.join(lowest, "a").select(
            F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("link"))
            .select("link.*").where("a <> b"))
        after = stage(spark, smaller.distinct(), "links")
        unstage(spark, stars)
        unstage(spark, edges)
        edges = after
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    members = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return members.union(members.select(F.col("component").alias("node"), "component").distinct())
