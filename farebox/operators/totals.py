"""Operators over saved ``id<TAB>revenue`` totals.

Saved totals come back from text, so they can be damaged: empty ids, NaN
or unreadable revenue, repeated ids from reruns.  These operators parse
them, drop what ranking cannot use, keep an audit of what was dropped and
collapse repeated ids to the most recently written value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.functions.totals_line import split_total, total_key, total_reject_reason, total_revenue


def parse_total_lines(lines: DataFrame, line_col: str = "line", key: str = "hack_license") -> DataFrame:
    """Add ``key`` (field 0 as written) and ``revenue`` (double or null) to each line."""
    fields = split_total(F.col(line_col))
    return lines.select("*", total_key(fields).alias(key), total_revenue(fields).alias("revenue"))


def valid_totals(totals: DataFrame, key: str = "hack_license", revenue: str = "revenue") -> DataFrame:
    """Keep totals with a non-empty key and a revenue that is neither null nor NaN.

    Zero, negative and infinite revenues stay; a key of blanks only is not
    empty.  Repeated keys are all kept.
    """
    rev = F.col(revenue)
    return totals.where((F.col(key) != F.lit("")) & rev.isNotNull() & ~F.isnan(rev))


def filter_valid_totals(lines: DataFrame, line_col: str = "line", key: str = "hack_license") -> DataFrame:
    """Saved total lines that ranking can use: ``line_id, key, revenue``."""
    parsed = parse_total_lines(lines, line_col, key)
    return valid_totals(parsed, key).select("line_id", key, "revenue")


def quarantine_totals(
    lines: DataFrame,
    line_col: str = "line",
    keep: tuple[str, ...] = ("line_id", "file_name", "line_no"),
) -> DataFrame:
    """Every saved total line that ranking skips, as stored, with its reason."""
    reason = total_reject_reason(split_total(F.col(line_col)))
    return lines.select(*keep, line_col, reason.alias("reason")).where(F.col("reason").isNotNull())


def last_total_per_key(
    totals: DataFrame,
    key: str = "hack_license",
    order: str | Column = "line_id",
    revenue: str = "revenue",
) -> DataFrame:
    """One row per key with the revenue of its most recently written line.

    Values are assigned, never added: the line with the largest ``order``
    wins even when its revenue is null, NaN or infinite.  ``order`` must be
    unique per key.  ``max_by`` is a partial aggregate, so a key repeated on
    many lines is reduced inside each task before the shuffle.
    """
    order = F.col(order) if isinstance(order, str) else order
    return totals.groupBy(key).agg(F.max_by(F.col(revenue), order).alias(revenue))


def stale_totals(
    lines: DataFrame, current: DataFrame, line_col: str = "line", key: str = "hack_license", tolerance: float = 0.005
) -> DataFrame:
    """Keys whose latest saved total disagrees with ``current`` (``key``, ``revenue``).

    Columns: ``key``, ``saved_revenue``, ``current_revenue`` and ``status``:
    ``unsaved`` (no saved line), ``gone`` (no current revenue), ``damaged`` (the
    saved revenue is not a finite number) or ``changed`` (they differ by more
    than ``tolerance``).  Null and empty keys are left out.
    """
    parsed = parse_total_lines(lines.select("line_id", line_col), line_col, key)
    revenue = F.col("revenue")
    finite = parsed.withColumn("revenue", F.when(~F.isnan(revenue) & (F.abs(revenue) < F.lit(float("inf"))), revenue))
    saved = last_total_per_key(finite.where(F.col(key) != F.lit("")), key).select(
        key, F.col("revenue").alias("saved_revenue"), F.lit(True).alias("is_saved")
    )
    now = current.where(F.col(key) != F.lit("")).select(key, F.col("revenue").alias("current_revenue"))
    status = (
        F.when(F.col("is_saved").isNull(), F.lit("unsaved"))
        .when(F.col("current_revenue").isNull(), F.lit("gone"))
        .when(F.col("saved_revenue").isNull(), F.lit("damaged"))
        .when(F.abs(F.col("saved_revenue") - F.col("current_revenue")) > tolerance, F.lit("changed"))
    )
    both = saved.join(now, key, "full_outer")
    return both.select(key, "saved_revenue", "current_revenue", status.alias("status")).where(F.col("status").isNotNull())
