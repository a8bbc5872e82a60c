"""Shards from a weighted hash tree of regions, racks and shards.

Every level draws among its children by hash: a child of weight ``w`` gets the
draw ``-ln(u) / w`` with ``u`` hashed from the document id and the child's
name, and the least draw wins.  A document therefore moves only when a draw on
its own path changes, so new weight pulls documents towards itself and nothing
moves between subtrees whose weights stay the same.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

# region -> rack -> shard number -> weight
Tree = Mapping[str, Mapping[str, Mapping[int, float]]]
ROWS_PER_CHUNK = 100_000


def balanced_tree(shards: int = 24, shards_per_rack: int = 4, racks_per_region: int = 3) -> Tree:
    """Shards 0 to ``shards - 1`` of equal weight, filling racks and regions in order."""
    tree: dict[str, dict[str, dict[int, float]]] = {}
    for shard in range(shards):
        rack = shard // shards_per_rack
        tree.setdefault(f"region{rack // racks_per_region}", {}).setdefault(f"rack{rack}", {})[shard] = 1.0
    return tree


def grown_tree(tree: Tree, weight: float = 1.0) -> Tree:
    """``tree`` with one more shard in a region of its own, so that documents move only into that shard."""
    shard = 1 + max(s for racks in tree.values() for shards in racks.values() for s in shards)
    return {**tree, f"region-of-{shard}": {f"rack-of-{shard}": {shard: weight}}}


def _draw(key: Column, children: Mapping[str | int, float]) -> Column:
    """The child with the least weighted draw for ``key``."""
    if len(children) == 1:
        return F.lit(next(iter(children)))
    draws = []
    for name, weight in children.items():
        u = (F.shiftrightunsigned(F.xxhash64(key, F.lit(str(name))), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
        draws.append(F.struct((-F.log(u) / F.lit(float(weight))).alias("draw"), F.lit(name).alias("name")))
    return F.array_min(F.array(*draws))["name"]


def assign_shards(docs: DataFrame, tree: Tree, column: str = "shard", id_col: str = "doc_id") -> DataFrame:
    """``docs`` with the shard of every row, by its id alone; rows without an id share one shard.

    Temporary columns are named after ``column``, so other columns stay as they are.
    """
    region, rack = f"_{column}_region", f"_{column}_rack"
    shard_weights = {r: {k: sum(s.values()) for k, s in racks.items()} for r, racks in tree.items()}

    def below(parent: str, options: Mapping[str, Mapping]) -> Column:
        choice = F.lit(None)
        for name, children in options.items():
            choice = F.when(F.col(parent) == name, _draw(F.col(id_col), children)).otherwise(choice)
        return choice

    racks = {k: s for racks in tree.values() for k, s in racks.items()}
    return (
        docs.withColumn(region, _draw(F.col(id_col), {r: sum(w.values()) for r, w in shard_weights.items()}))
        .withColumn(rack, below(region, shard_weights))
        .withColumn(column, below(rack, racks).cast("int"))
        .drop(region, rack)
    )


def number_slots(placed: DataFrame, rows: int, id_col: str = "doc_id", order: tuple[str, ...] = ()) -> DataFrame:
    """``placed`` with ``slot``: gapless numbers from 0 within every shard.

    A shard's rows are numbered in chunks of about ``ROWS_PER_CHUNK``, so no
    task sorts a whole shard; a chunk starts where the ones before it end.
    ``rows`` is the table's row count.  ``order`` breaks ties of repeated ids.
    """
    chunks = 1 + rows // ROWS_PER_CHUNK
    cut = placed.withColumn("_chunk", F.pmod(F.xxhash64(F.lit("chunk"), id_col), F.lit(chunks)))
    before = W.partitionBy("shard").orderBy("_chunk").rowsBetween(W.unboundedPreceding, -1)
    starts = (
        cut.groupBy("shard", "_chunk")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .select("shard", "_chunk", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    )
    within = W.partitionBy("shard", "_chunk").orderBy(id_col, *order)
    return (
        cut.withColumn("_place", F.row_number().over(within))
        .join(starts, ["shard", "_chunk"])
        .withColumn("slot", F.col("_start") + F.col("_place") - 1)
        .drop("_chunk", "_place", "_start")
    )


def shard_documents(docs: DataFrame, shards: int = 24) -> DataFrame:
    """Shard, slot and next shard of every document once there is one shard more.

    Columns: ``doc_id``, ``size`` (UTF-8 bytes of the text plus 8), ``text_crc32``,
    ``law`` (always ``key``: only the id and the number of shards decide),
    ``shard``, ``slot`` and ``grown_shard``.  A null text counts as empty;
    repeated rows share a shard and take a slot each.
    """
    tree, text = balanced_tree(shards), F.coalesce("text", F.lit(""))
    sized = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        (F.octet_length(text).cast("long") + 8).alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    placed = assign_shards(assign_shards(sized, tree), grown_tree(tree), "grown_shard")
    slotted = number_slots(placed, docs.count(), order=("text_crc32", "size"))
    return slotted.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
