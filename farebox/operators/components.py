"""Connected components of a table of links, with no task that holds a whole component."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.sources.tables import stored


def _to_least_neighbour(links: DataFrame, smaller_only: bool) -> DataFrame:
    """Link the neighbours of every node to the least node it knows.

    Either its larger neighbours, or the node itself and its smaller ones.
    """
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    around = both.where("b < a") if smaller_only else both
    least = around.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    known = around.join(least, "a")
    if smaller_only:
        moved = known.select("b", "least").unionByName(least.select(F.col("a").alias("b"), "least"))
    else:
        moved = known.where("b > a").select("b", "least")
    return moved.where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` for every node of ``links`` (``a``, ``b``, of any type with an order).

    The root is the least node that a chain of links reaches; it is listed too.
    Both sides of the links are turned into stars around the least node known,
    over and over, until nothing changes.  The number of rounds grows with the
    logarithm of the longest chain, and every round is written to shared storage.
    """
    nodes = stored(links.select("a", "b").distinct(), "links")
    now, before = nodes.where("a != b"), None
    while True:
        state = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        now = stored(_to_least_neighbour(_to_least_neighbour(now, False), True), "links")
    alone = nodes.select(F.explode(F.array("a", "b")).alias("node")).join(now.select(F.col("a").alias("node")), "node", "left_anti").distinct()
    return now.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(alone.select("node", F.col("node").alias("root")))
