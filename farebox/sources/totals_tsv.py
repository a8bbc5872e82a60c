"""Saved totals as headerless ``key<TAB>revenue`` text files.

Totals are the output of every revenue job and the input of ranking.  The
writer can spread them over a fixed number of shard files so that every key
lands in exactly one shard and each shard is sorted by key, the layout a
keyed reduce step leaves behind.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.totals_line import format_total, split_total, split_written_total, total_key, total_revenue
from farebox.sources.text_files import read_lines


def write_totals_tsv(
    totals: DataFrame,
    key: str,
    path: str,
    num_files: int | None = None,
    revenue: str = "revenue",
) -> None:
    """Write ``key<TAB>revenue`` lines to a new folder; refuse an existing one.

    With ``num_files`` the rows are hash-partitioned by key into at most that
    many files and sorted by key inside each file.  Totals hold one row per
    key, so this shuffle moves only the aggregated rows.
    """
    out = totals
    if num_files is not None:
        if num_files < 1:
            raise ValueError("num_files must be at least 1")
        out = out.repartition(num_files, F.col(key)).sortWithinPartitions(F.col(key))
    out.select(format_total(F.col(key), F.col(revenue)).alias("value")).write.mode("errorifexists").text(path)


def write_ranked_tsv(ranked: DataFrame, key: str, path: str, revenue: str = "revenue", rank: str = "rank") -> None:
    """Write a small ranked list as one file, smallest revenue (largest rank) first.

    The input is a top-k result, so it holds at most k rows and one task
    writes it; the shuffle to that task keeps everything before it parallel.
    """
    (
        ranked.repartition(1)
        .sortWithinPartitions(F.col(rank).desc())
        .select(format_total(F.col(key), F.col(revenue)).alias("value"))
        .write.mode("errorifexists")
        .text(path)
    )


def read_totals_tsv(
    spark: SparkSession,
    paths: str | Iterable[str],
    key: str = "hack_license",
    recursive: bool = False,
    written_here: bool = False,
) -> DataFrame:
    """Saved totals read back, one row per line, blank lines included.

    Columns: ``file_path``, ``file_modified``, ``position`` (orders the lines of
    a file), ``line``, ``<key>`` (field 0 as written) and ``revenue`` (double,
    null when missing or not a number).  ``written_here`` reads files of
    :func:`write_totals_tsv`, whose keys may hold tabs: the revenue follows the last one.
    """
    lines = read_lines(spark, paths, recursive=recursive)
    fields = (split_written_total if written_here else split_total)(F.col("value"))
    return lines.select(
        "file_path",
        "file_modified",
        # A split of a file is read in order by one task.
        F.struct(F.col("_metadata.file_block_start"), F.monotonically_increasing_id().alias("row")).alias("position"),
        F.col("value").alias("line"),
        total_key(fields).alias(key),
        total_revenue(fields).alias("revenue"),
    )


def scan_totals_tsv(spark: SparkSession, paths: str | Iterable[str], key: str = "hack_license") -> DataFrame:
    """Saved totals as ``(key, revenue)`` rows; nothing is dropped."""
    return read_totals_tsv(spark, paths, key=key).select(key, "revenue")


def read_date_totals_tsv(spark: SparkSession, paths: str | Iterable[str]) -> DataFrame:
    """Date totals written as ``yyyy-MM-dd<TAB>revenue`` back as ``(pickup_date, revenue)``."""
    totals = read_totals_tsv(spark, paths, key="date_text")
    return totals.select(F.col("date_text").try_cast("date").alias("pickup_date"), "revenue")
