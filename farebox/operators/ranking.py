"""Top-k rankings of totals, overall or within groups.

Rows are ranked by revenue descending and then by key ascending (code-point
order), so the result never depends on arrival order and ties never widen
it: exactly ``min(k, n)`` rows come back per group.

The overall ranking sorts with a limit and numbers the ``k`` rows that remain;
the ranking within groups is ``row_number() <= k``, which Spark plans as a
window group limit.  Either way every task first keeps only its own best ``k``
rows (per group), and just those cross the shuffle, for any ``k``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.sources.tables import stored


def _check_k(k: int) -> None:
    if k < 1:
        raise ValueError("k must be at least 1")


def _order(key: str, revenue: str):
    return [F.col(revenue).desc(), F.col(key).asc()]


def top_k_totals(totals: DataFrame, key: str, k: int = 5, revenue: str = "revenue") -> DataFrame:
    """The ``k`` largest totals (or all if fewer), listed smallest first.

    Columns: ``key``, ``revenue`` and ``rank`` (1 for the most revenue).
    """
    _check_k(k)
    best = totals.select(key, revenue).orderBy(*_order(key, revenue)).limit(k)
    window = Window.partitionBy(F.lit(0)).orderBy(*_order(key, revenue))
    return best.withColumn("rank", F.row_number().over(window)).orderBy(F.col("rank").desc())


def top_k_per_group(
    totals: DataFrame,
    group_cols: Sequence[str],
    key: str,
    k: int = 5,
    revenue: str = "revenue",
) -> DataFrame:
    """A separate top ``k`` within each group.

    Columns: ``group_cols``, ``rank``, ``key``, ``revenue``.  A group with no
    rows has no rows.
    """
    _check_k(k)
    group_cols = list(group_cols)
    window = Window.partitionBy(*group_cols).orderBy(*_order(key, revenue))
    ranked = totals.select(*group_cols, F.row_number().over(window).alias("rank"), key, revenue)
    return ranked.where(F.col("rank") <= k)


def with_positions(df: DataFrame, *order: str) -> DataFrame:
    """``df`` with ``position`` (1 for the least row in ``order``) and ``rows``, the number of all rows.

    Rows are dealt into ranges of the order, numbered within their range and moved
    on by the sizes of the ranges before it, so no task orders all of them.  The
    ranges are written first, because Spark may draw other ones when it repeats the step.
    """
    ranges = stored(df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()), "ordered-ranges")
    sizes = ranges.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    every = Window.partitionBy(F.lit(0))  # one row for each range
    before = sizes.select(
        "_range",
        F.coalesce(F.sum("_size").over(every.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"),
        F.sum("_size").over(every).alias("rows"),
    )
    position = F.col("_before") + F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    return ranges.join(before, "_range").select(*df.columns, position.alias("position"), "rows")
