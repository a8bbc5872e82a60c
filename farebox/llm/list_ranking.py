"""Running sums along a linked list that no task can hold.

Items that follow one another inside a batch are first added up there, which leaves
one item for every such run.  In each later round, items draw a coin from their key:
one that drew heads is absorbed by the item before it if that one drew tails, which
takes about a quarter of the list away.  A list of bounded size is ranked in one
task, and the absorbed items then get their sums from those that took them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.text_batches import saved

LAST_ITEMS = 50_000
KEY, NEXT, SUMS = ["place", "item"], ["next_place", "next_item"], ["leaves", "savings"]
ITEMS = ", ".join(f"{name} long" for name in (*KEY, *NEXT, *SUMS))
_RUNS = f"{ITEMS}, first_place long, first_item long, last boolean"


def _codes(places: np.ndarray, items: np.ndarray) -> np.ndarray:
    """One number for every key of a batch."""
    return np.unique(places, return_inverse=True)[1].astype(np.int64) * (items.max(initial=0) + 1) + items


def add_up_runs(table: pa.RecordBatch | pa.Table) -> pa.RecordBatch:
    """Running sums of every item of ``table`` from the first item of its run, which is named in ``first_place`` and ``first_item``.

    A run ends where the next item is not in the table.
    """
    n = table.num_rows
    place, item, next_place, next_item, *sums = (np.asarray(table[c].fill_null(-1)).astype(np.int64) for c in (*KEY, *NEXT, *SUMS))
    codes = _codes(np.append(place, next_place), np.append(item, np.maximum(next_item, 0)))
    order = np.argsort(codes[:n])
    found = order[np.minimum(np.searchsorted(codes[:n], codes[n:], sorter=order), max(n - 1, 0))] if n else order
    inside = (codes[:n][found] == codes[n:]) & (next_item >= 0)
    before, first = np.full(n, -1), np.arange(n)
    before[found[inside]] = np.flatnonzero(inside)
    # Each step doubles the stretch before every item that is already in its sums.
    while (open_ := np.flatnonzero(before >= 0)).size:
        other = before[open_]
        for total in sums:
            total[open_] += total[other]
        first[open_], before[open_] = first[other], before[other]
    columns = [table[c] for c in (*KEY, *NEXT)] + [pa.array(s) for s in sums] + [pa.array(place[first]), pa.array(item[first]), pa.array(~inside)]
    columns = [c.combine_chunks() if isinstance(c, pa.ChunkedArray) else c for c in columns]
    return pa.RecordBatch.from_arrays(columns, [*KEY, *NEXT, *SUMS, "first_place", "first_item", "last"])


def _in_batches(items: DataFrame) -> DataFrame:
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from map(add_up_runs, batches)

    return items.select(*KEY, *NEXT, *SUMS).mapInArrow(add, _RUNS)


def _at_once(items: DataFrame) -> DataFrame:
    """The same for a list of bounded size, in one task."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        if held:
            yield add_up_runs(pa.Table.from_batches(held))

    return items.select(*KEY, *NEXT, *SUMS).repartition(1).mapInArrow(add, _RUNS)


def _halved(items: DataFrame, number: int) -> DataFrame:
    """``items`` after one round, each with the item that it absorbed (``gone``) and its own sums before."""
    coin = F.xxhash64(*KEY, F.lit(number)).bitwiseAND(1)
    tails, heads = items.where(coin == 0).alias("t"), items.where(coin == 1).alias("h")
    joined = tails.join(heads, (F.col("t.next_place") == F.col("h.place")) & (F.col("t.next_item") == F.col("h.item")), "full")
    stays, absorbed = F.col("t.place").isNotNull(), F.col("t.place").isNotNull() & F.col("h.place").isNotNull()
    key = [F.when(stays, F.col(f"t.{c}")).otherwise(F.col(f"h.{c}")).alias(c) for c in KEY]
    after = [F.when(F.col("h.place").isNotNull(), F.col(f"h.{c}")).otherwise(F.col(f"t.{c}")).alias(c) for c in NEXT]
    totals = [(F.coalesce(f"t.{c}", F.lit(0)) + F.coalesce(f"h.{c}", F.lit(0))).alias(c) for c in SUMS]
    gone = [F.when(absorbed, F.col(f"h.{c}")).alias(f"gone_{c}") for c in KEY]
    return joined.select(*key, *after, *totals, *gone, *[F.col(f"t.{c}").alias(f"own_{c}") for c in SUMS])


def running_sums(items: DataFrame, last_items: int = LAST_ITEMS) -> DataFrame:
    """``place``, ``item`` and the sums of ``leaves`` and ``savings`` over the list up to and with each item.

    ``items`` is one linked list: its key (``place``, ``item``), the key of the next
    item (null at the end) and the two numbers.  Items that often follow one another
    should share a partition and stand near each other.  Lists of up to
    ``last_items`` runs are ranked in one task.
    """
    runs = saved(_in_batches(items), "list-runs")
    rest = runs.where("last").select(F.col("first_place").alias("place"), F.col("first_item").alias("item"), *NEXT, *SUMS)
    rounds = []
    while rest.count() > last_items:
        rounds.append(saved(_halved(rest, len(rounds)), "list-round"))
        rest = rounds[-1].select(*KEY, *NEXT, *SUMS)
    own = rest.select(*KEY, *[F.col(c).alias(f"own_{c}") for c in SUMS])
    before = _at_once(rest).join(own, KEY).select(*KEY, *[(F.col(c) - F.col(f"own_{c}")).alias(c) for c in SUMS])
    for taken in reversed(rounds):
        before = saved(before, "list-sums")
        absorbed = taken.where("gone_place is not null").select(*KEY, "gone_place", "gone_item", *[f"own_{c}" for c in SUMS]).join(before, KEY)
        before = before.unionByName(absorbed.select(F.col("gone_place").alias("place"), F.col("gone_item").alias("item"), *[(F.col(c) + F.col(f"own_{c}")).alias(c) for c in SUMS]))
    starts = before.select(F.col("place").alias("first_place"), F.col("item").alias("first_item"), *[F.col(c).alias(f"before_{c}") for c in SUMS])
    return runs.join(starts, ["first_place", "first_item"]).select(*KEY, *[(F.col(c) + F.col(f"before_{c}")).alias(c) for c in SUMS])
