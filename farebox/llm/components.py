"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.text_batches import saved


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """Every node links its larger (or other) neighbours to the smallest node it knows."""
    both = links.select(F.col("a").alias("u"), F.col("b").alias("v"))
    turned = links.select(F.col("b").alias("u"), F.col("a").alias("v"))
    around = both.unionByName(turned) if larger else both.unionByName(turned).where("v < u")
    least = around.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
    moved = around.join(least, "u")
    ends = moved.where("v > u").select("v", "m") if larger else moved.select("v", "m").unionByName(least.select(F.col("u").alias("v"), "m"))
    return ends.where("v != m").select(F.col("v").alias("a"), F.col("m").alias("b")).distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is linked to, for every node of ``links`` (``a``, ``b``) but the roots.

    Stars are rebuilt until nothing changes; their number grows with the logarithm of the longest chain.
    """
    links = saved(links.where("a != b").select("a", "b").distinct(), "links")
    before = None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        links = saved(_star(_star(links, larger=True), larger=False), "links")
