"""Connected components of an undirected graph given as links between numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelwise.llm.common import stored


def _signature(links: DataFrame) -> tuple:
    row = links.agg(F.count("*").alias("n"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)")).alias("s")).first()
    return row["n"], row["s"]


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node that has a link; the component is its smallest node.

    `links` has the columns `a` and `b`. In turn, every node hands its larger neighbours
    and then its smaller ones to the smallest neighbour, until all components are stars.
    The rounds grow with the logarithm of the longest path. Minima are combined before
    the shuffle and joined back, so no task has to hold a hub's neighbours.
    """
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
                   .distinct(), "links")
    before = _signature(links)
    while True:
        both = links.select(F.col("high").alias("node"), F.col("low").alias("other")) \
            .union(links.select(F.col("low").alias("node"), F.col("high").alias("other")))
        smallest = both.groupBy("node").agg(F.min("other").alias("least")) \
            .select("node", F.least("node", "least").alias("least"))
        links = both.where("other > node").join(smallest, "node") \
            .select(F.col("other").alias("high"), F.col("least").alias("low")).distinct()
        smallest = links.groupBy("high").agg(F.min("low").alias("least"))
        links = links.join(smallest, "high").select(
            F.explode(F.array(F.struct("high", "least"), F.struct(F.col("low").alias("high"), "least"))).alias("x")) \
            .select("x.high", F.col("x.least").alias("low")).where("high <> low").distinct()
        links = stored(links, "links")
        after = _signature(links)
        if after == before:
            break
        before = after
    return links.select(F.col("high").alias("node"), F.col("low").alias("component")) \
        .union(links.select("low", "low").distinct())
