"""The trie of conversation beginnings, and what sharing them would save.

Conversations that begin with the same turns share a node for each of these turns.
The tree is walked as an Euler tour: every node has an arc that enters it and one
that leaves it, linked into one list.  Ranking that list gives running sums at every
arc, and the difference between a node's two arcs is the sum over its subtree, so
no subtree is ever gathered.

A node is named by its depth and the smallest conversation in it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.llm.list_ranking import LAST_ITEMS, running_sums
from farebox.llm.text_batches import saved
from farebox.operators.ranking import with_positions

# Turns of one conversation that a task numbers at once, and conversation ids joined into one text.
TURN_BLOCK, ID_BLOCK = 256, 8192
_PREFIX = ["depth", "x", "y"]


def turn_prefixes(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``depth``, ``size`` (bytes of the text), ``length`` of the conversation, and ``x``, ``y``, ``px``, ``py``.

    ``x`` and ``y`` are 128 bits that two turns share if all turns up to them are equal;
    ``px`` and ``py`` are those of the turn before.  A long conversation is numbered in
    blocks of turn numbers, whose sums are then added.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    block = F.coalesce(F.floor(F.col("turn") / TURN_BLOCK), F.lit(-(1 << 62)))
    hashed = saved(
        turns.where(F.col("conv_id").isNotNull()).select(
            F.col("conv_id").cast("long"), block.alias("block"), F.col("turn").cast("long"), F.octet_length(text).alias("size"), F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit(1), text, role).alias("b")
        ),
        "turn-hashes",
    )
    part, every = Window.partitionBy("conv_id", "block"), Window.partitionBy("conv_id")
    earlier = every.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    counts = hashed.groupBy("conv_id", "block").agg(F.count(F.lit(1)).alias("turns"))
    counts = counts.select("conv_id", "block", F.coalesce(F.sum("turns").over(earlier), F.lit(0)).alias("before"), F.sum("turns").over(every).alias("length"))
    depth = F.col("before") + F.row_number().over(part.orderBy(F.col("turn").asc_nulls_first(), "a", "b"))
    placed = hashed.join(counts, ["conv_id", "block"]).select("conv_id", "block", "size", "length", depth.alias("depth"), "a", "b")
    placed = saved(placed.withColumns({"a": F.xxhash64("depth", "a"), "b": F.xxhash64("b", "depth")}), "numbered-turns")
    sums = placed.groupBy("conv_id", "block").agg(F.bit_xor("a").alias("xa"), F.bit_xor("b").alias("xb"))
    sums = sums.select("conv_id", "block", *[F.coalesce(F.bit_xor(c).over(earlier), F.lit(0)).alias(c) for c in ("xa", "xb")])
    upto = part.orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    joined = placed.join(sums, ["conv_id", "block"]).withColumns({"x": F.bit_xor("a").over(upto).bitwiseXOR(F.col("xa")), "y": F.bit_xor("b").over(upto).bitwiseXOR(F.col("xb"))})
    return joined.select("conv_id", "depth", "size", "length", "x", "y", F.col("x").bitwiseXOR(F.col("a")).alias("px"), F.col("y").bitwiseXOR(F.col("b")).alias("py"))


def joined_ids_sha256(ends: DataFrame) -> DataFrame:
    """``ends_sha256`` of the ascending, comma-joined ``conv_id`` values of every ``depth``, ``x``, ``y``.

    Ids are joined in blocks first.  The blocks of one node then pass through its
    hash one by one, so memory does not grow with the number of equal conversations.
    """
    block = F.floor(F.col("conv_id") / ID_BLOCK).alias("block")
    ids = F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string")), ",")
    blocks = ends.groupBy(*_PREFIX, block).agg(ids.alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, state = None, None
        for batch in batches:
            found = []
            for *own, ids in zip(*(batch.column(c).to_pylist() for c in (*_PREFIX, "ids"))):
                if own == key:
                    state.update(b"," + ids.encode())
                    continue
                if key:
                    found.append((*key, state.hexdigest()))
                key, state = own, hashlib.sha256(ids.encode())
            yield _digests(found)
        if key:
            yield _digests([(*key, state.hexdigest())])

    return blocks.repartition(*_PREFIX).sortWithinPartitions(*_PREFIX, "block").mapInArrow(digest, "depth long, x long, y long, ends_sha256 string")


def _digests(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * 4
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (*[pa.int64()] * 3, pa.string()))], [*_PREFIX, "ends_sha256"])


def tour_arcs(nodes: DataFrame) -> DataFrame:
    """The Euler tour of ``nodes`` as a linked list for :func:`running_sums`.

    Arc 2d of conversation c enters its node at depth d, arc 2d + 1 leaves it.  A node's
    leaf and savings count where it is entered.
    """
    down = F.struct(F.col("first_child").alias("next_place"), (2 * F.col("depth") + 2).alias("next_item"))
    turn = F.struct(F.col("conv_id").alias("next_place"), (2 * F.col("depth") + 1).alias("next_item"))
    across = F.struct(F.col("next_sibling").alias("next_place"), (2 * F.col("depth")).alias("next_item"))
    up = F.struct(F.col("parent_conv_id").alias("next_place"), F.when(F.col("parent_conv_id").isNotNull(), 2 * F.col("depth") - 1).alias("next_item"))
    leaf = (F.col("n_children") == 0).cast("long")
    enter = F.struct((2 * F.col("depth")).alias("item"), F.when(leaf == 0, down).otherwise(turn).alias("after"), leaf.alias("leaves"), F.col("own_saved").alias("savings"))
    leave = F.struct((2 * F.col("depth") + 1).alias("item"), F.when(F.col("next_sibling").isNotNull(), across).otherwise(up).alias("after"), F.lit(0).cast("long").alias("leaves"), F.lit(0).cast("long").alias("savings"))
    arcs = nodes.select(F.col("conv_id").alias("place"), F.explode(F.array(enter, leave)).alias("arc"))
    # A conversation's own turns mostly follow one another in the tour.
    stretch = F.floor(F.col("arc.item") / ID_BLOCK)
    return arcs.repartition("place", stretch).sortWithinPartitions("place", "arc.item").select("place", "arc.item", "arc.after.next_place", "arc.after.next_item", "arc.leaves", "arc.savings")


def build_trie(turns: DataFrame, conversations: DataFrame | None = None, last_items: int = LAST_ITEMS) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    ``conversations`` (``conv_id``) may name more conversations, which have no turns.
    Turns are ordered by number, null first; equal numbers by a hash of their content.
    Null roles and texts count as empty; rows without a conversation are left out.

    Columns: ``conv_id`` (the smallest that begins so) and ``depth`` name the node;
    ``parent_conv_id``; ``n_convs`` that begin so; ``n_children``; ``n_leaves`` of its
    subtree; ``saved_tokens``, what its subtree would save if every shared turn were
    stored once, in UTF-8 bytes; ``ends_sha256`` of the ids of the conversations that
    end here, ascending and comma-joined.  The root has depth 0 and no parent.
    Without conversations the result is empty.
    """
    prefixes = saved(turn_prefixes(turns), "turn-prefixes")
    members = prefixes.where("depth = 1").select("conv_id")
    if conversations is not None:
        members = members.unionByName(conversations.where("conv_id is not null").select(F.col("conv_id").cast("long"))).distinct()
    root = members.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).where("n_convs > 0")
    zero = F.lit(0).cast("long")
    root = root.select(*[zero.alias(c) for c in _PREFIX], "conv_id", "n_convs", zero.alias("size"), F.lit(None).cast("long").alias("px"), F.lit(None).cast("long").alias("py"))
    named = prefixes.groupBy(*_PREFIX).agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.max("size").cast("long").alias("size"), F.min("px").alias("px"), F.min("py").alias("py"))
    nodes = saved(named.unionByName(root), "trie-nodes")

    above = nodes.where("depth > 0").select((F.col("depth") - 1).alias("depth"), F.col("px").alias("x"), F.col("py").alias("y"), "conv_id")
    children = above.groupBy(*_PREFIX).agg(F.count(F.lit(1)).alias("n_children"), F.min("conv_id").alias("first_child"))
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("x").alias("px"), F.col("y").alias("py"), F.col("conv_id").alias("parent_conv_id"))
    linked = nodes.join(parents, ["depth", "px", "py"], "left").join(children, _PREFIX, "left").fillna(0, ["n_children"])
    ordered = with_positions(linked.drop("px", "py"), "depth", "parent_conv_id", "conv_id")
    siblings = ordered.select((F.col("position") - 1).alias("position"), "depth", "parent_conv_id", F.col("conv_id").alias("next_sibling"))
    tree = saved(ordered.join(siblings, ["position", "depth", "parent_conv_id"], "left").withColumn("own_saved", (F.col("n_convs") - 1) * F.col("size")), "trie")

    sums = running_sums(tour_arcs(tree), last_items)
    sign = 2 * (F.col("item") % 2) - 1
    subtree = sums.groupBy(F.col("place").alias("conv_id"), F.floor(F.col("item") / 2).alias("depth")).agg(F.sum(sign * F.col("leaves")).alias("later_leaves"), F.sum(sign * F.col("savings")).alias("later_saved"))
    ends = prefixes.where("depth = length").select(*_PREFIX, "conv_id")
    if conversations is not None:
        turnless = members.join(ends.select("conv_id"), "conv_id", "left_anti")
        ends = ends.unionByName(turnless.select(*[zero.alias(c) for c in _PREFIX], "conv_id"))
    none = F.lit(hashlib.sha256(b"").hexdigest())
    leaf = (F.col("n_children") == 0).cast("long")
    return tree.join(subtree, ["conv_id", "depth"]).join(joined_ids_sha256(ends), _PREFIX, "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", (F.col("later_leaves") + leaf).alias("n_leaves"),
        (F.col("later_saved") + F.col("own_saved")).alias("saved_tokens"), F.coalesce("ends_sha256", none).alias("ends_sha256"),
    )
