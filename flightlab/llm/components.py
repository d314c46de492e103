"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlab.plans.storage import materialize


def connected_components(links: DataFrame, source: str = "a", target: str = "b") -> DataFrame:
    """(node, component) for every linked node; the component is the smallest node it reaches.

    Each round first ties every node's larger neighbours, then its smaller ones, to the
    smallest node around it, until each component is a star.  A node's neighbours are never
    gathered: the smallest is an aggregate, joined back to the links.
    """
    small, large = F.least(source, target), F.greatest(source, target)
    links = links.where(F.col(source) != F.col(target)).select(small.alias("low"), large.alias("high")).distinct()
    links = materialize(links, "component_links", reliable=True)
    before = None
    while True:
        both = links.unionByName(links.select(F.col("high").alias("low"), F.col("low").alias("high")))  # (node, neighbour)
        least = both.groupBy("low").agg(F.least(F.col("low"), F.min("high")).alias("least"))
        larger = both.where("high > low").join(least, "low").select(F.col("least").alias("low"), "high")
        least = larger.groupBy("high").agg(F.min("low").alias("least"))
        smaller = larger.join(least, "high").select(F.col("least").alias("low"), F.col("low").alias("high"))
        links = smaller.where("low != high").unionByName(least.select(F.col("least").alias("low"), "high")).distinct()
        links = materialize(links, "component_links", reliable=True)
        now = links.agg(F.count("*"), F.sum(F.xxhash64("low", "high").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
                links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
            )
        before = now
