"""Connected components of a graph held in DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import work_root


def smallest_reachable(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of ``edges`` (a, b) can reach, as (node, root).

    Every round replaces a link by one to the smallest neighbour of either end
    (first over all larger neighbours, then over the rest), which flattens the graph
    to stars in a number of rounds that grows with the logarithm of its size. Only
    counts reach the driver; each round's links are written to the checkpoint
    folder, so lineage stays short and lost executors cost one round at most.
    """
    work_root(edges.sparkSession)
    links = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b")
    links = links.distinct().checkpoint()
    last = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("low")).select(
            F.col("a").alias("at"), F.least("a", "low").alias("low"))
        larger = both.join(low, both["a"] == low["at"]).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        low = larger.groupBy("a").agg(F.min("b").alias("low")).withColumnRenamed("a", "at")
        smaller = larger.join(low, larger["a"] == low["at"])
        links = smaller.select("b", "low").union(smaller.select("a", "low")).toDF("a", "b").where("a > b")
        links = links.distinct().checkpoint()
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == last:
            break
        last = state
    nodes = links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return nodes.union(links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
