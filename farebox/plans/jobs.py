"""Batch jobs: delivered fare files in, totals files and tables out.

Each job is one declarative plan: Spark reads the files, parses and filters
every line inside the scan stage, pre-aggregates per task, shuffles only
partial sums and writes through its commit protocol, so a lost executor
only reruns its tasks.  Writers refuse an existing output folder.

After writing, a job returns its output read back from storage.  That is
the answer a downstream user sees, and it cuts the lineage: collecting the
returned DataFrame reads the small output instead of rerunning the job.
The development sample is the exception: its text file holds only the
lines, so the job returns the selected rows with their ids.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.operators.cleaning import drop_malformed_rows, line_quality_by_file, quarantine_lines
from farebox.operators.ranking import top_k_totals
from farebox.operators.revenue import revenue_by_date, revenue_by_driver
from farebox.operators.totals import last_total_per_key, quarantine_totals, valid_totals
from farebox.schema import FARE_COLUMNS
from farebox.sources.text_files import read_lines
from farebox.sources.totals_tsv import (
    read_date_totals_tsv,
    read_totals_tsv,
    write_ranked_tsv,
    write_totals_tsv,
)

DEFAULT_SHARDS = 8


# Fields the revenue jobs use; the other amounts are not parsed.
REVENUE_FIELDS = ("medallion", "hack_license", "pickup_datetime", "total_amount")


def trips_from_files(
    spark: SparkSession, input_paths: str | Iterable[str], columns: Iterable[str] = REVENUE_FIELDS
) -> DataFrame:
    """Countable trips from every delivered fare file under ``input_paths``."""
    lines = read_lines(spark, input_paths).select("file_name", "value")
    return drop_malformed_rows(lines, line_col="value", keep=("file_name",), columns=tuple(columns))


def daily_revenue_job(
    spark: SparkSession,
    input_paths: str | Iterable[str],
    output_path: str,
    num_files: int = DEFAULT_SHARDS,
) -> DataFrame:
    """Question one: exact revenue per pickup date over all delivered files.

    Writes ``yyyy-MM-dd<TAB>revenue`` lines into at most ``num_files``
    files, each date in one file and each file sorted by date.  Returns
    ``(pickup_date, revenue)`` read back from the files.
    """
    totals = revenue_by_date(trips_from_files(spark, input_paths))
    write_totals_tsv(totals, "pickup_date", output_path, num_files)
    return read_date_totals_tsv(spark, output_path)


def driver_revenue_job(
    spark: SparkSession,
    input_paths: str | Iterable[str],
    output_path: str,
    num_files: int = DEFAULT_SHARDS,
) -> DataFrame:
    """Exact revenue per driver id over all delivered files, saved for ranking.

    Ids are compared exactly (case, spaces and Unicode kept; the empty id is
    a driver of its own).  Writes ``id<TAB>revenue`` lines into at most
    ``num_files`` sorted shards and returns ``(hack_license, revenue)`` read
    back.
    """
    totals = revenue_by_driver(trips_from_files(spark, input_paths))
    write_totals_tsv(totals, "hack_license", output_path, num_files)
    return read_totals_tsv(spark, output_path, written_here=True).select("hack_license", "revenue")


def line_quality_job(spark: SparkSession, input_paths: str | Iterable[str], output_path: str) -> DataFrame:
    """Check delivered files before their totals are trusted.

    Writes one row per file (Parquet): all its lines and the count of each
    outcome (header, blank, short, bad pickup, bad total, valid).  Returns
    the rows read back.
    """
    lines = read_lines(spark, input_paths).select("file_name", "value")
    line_quality_by_file(lines, line_col="value").write.mode("errorifexists").parquet(output_path)
    return spark.read.parquet(output_path)


def rank_saved_totals(
    spark: SparkSession, totals_paths: str | Iterable[str], k: int = 5, written_here: bool = False
) -> DataFrame:
    """Top ``k`` drivers from saved totals files (folders are searched recursively).

    Lines with an empty id or a null or NaN revenue are skipped.  When an id
    was saved more than once, the most recently written file wins (latest
    modification time, then path), and within a file the last line.
    ``written_here`` says that the files come from :func:`driver_revenue_job`,
    whose ids may hold tabs.
    """
    saved = valid_totals(read_totals_tsv(spark, totals_paths, recursive=True, written_here=written_here))
    written = F.struct(F.col("file_modified"), F.col("file_path"), F.col("position"))
    latest = last_total_per_key(saved, "hack_license", order=written)
    return top_k_totals(latest, "hack_license", k)


def top_drivers_from_totals_job(
    spark: SparkSession,
    totals_paths: str | Iterable[str],
    output_path: str,
    k: int = 5,
    written_here: bool = False,
) -> DataFrame:
    """Rank saved driver totals and write the top ``k``, smallest revenue first.

    Returns ``(hack_license, revenue, rank)``, rank 1 for the most revenue.
    """
    ranked = rank_saved_totals(spark, totals_paths, k, written_here)
    write_ranked_tsv(ranked, "hack_license", output_path)
    return _read_ranked(spark, output_path, k)


def top_drivers_job(
    spark: SparkSession,
    input_paths: str | Iterable[str],
    totals_path: str,
    output_path: str,
    k: int = 5,
    num_files: int = DEFAULT_SHARDS,
) -> DataFrame:
    """Question two end to end: fare files, saved driver totals, top ``k`` drivers.

    The driver totals are written to ``totals_path`` and ranked from that
    saved copy, so a rerun of the ranking never has to reread the fares.
    """
    driver_revenue_job(spark, input_paths, totals_path, num_files)
    return top_drivers_from_totals_job(spark, totals_path, output_path, k, written_here=True)


def _read_ranked(spark: SparkSession, path: str, k: int) -> DataFrame:
    """A written top-``k`` list read back, with its ranks recomputed from
    revenue and id (the same order that produced the file)."""
    saved = read_totals_tsv(spark, path, written_here=True).where(F.col("line") != F.lit(""))
    return top_k_totals(saved.select("hack_license", "revenue"), "hack_license", k)


def load_trip_table(lines: DataFrame, output_path: str, line_col: str = "line") -> DataFrame:
    """Write the typed trip table (Parquet) from raw fare lines.

    One row per valid line, repeats kept: ``line_id, file_name`` and the
    eleven typed fields.  Returns the table read back.
    """
    trips = drop_malformed_rows(lines, line_col=line_col, keep=("line_id", "file_name"))
    trips.select("line_id", "file_name", *FARE_COLUMNS).write.mode("errorifexists").parquet(output_path)
    return lines.sparkSession.read.parquet(output_path)


def quarantine_bad_lines(lines: DataFrame, output_path: str, line_col: str = "line") -> DataFrame:
    """Write every discarded fare line with its reason to a quarantine table.

    Returns ``(line_id, file_name, line_no, line, reason)`` read back.
    """
    quarantine_lines(lines, line_col=line_col).write.mode("errorifexists").parquet(output_path)
    return lines.sparkSession.read.parquet(output_path)


def quarantine_bad_totals(total_lines: DataFrame, output_path: str, line_col: str = "line") -> DataFrame:
    """Write every saved total line that ranking skips, with its reason.

    Returns ``(line_id, file_name, line_no, line, reason)`` read back.
    """
    quarantine_totals(total_lines, line_col=line_col).write.mode("errorifexists").parquet(output_path)
    return total_lines.sparkSession.read.parquet(output_path)


def dev_subset_lines(lines: DataFrame, output_path: str, n: int = 1000) -> DataFrame:
    """Cut the development sample: the first ``n`` lines of the first file.

    The first file is the smallest ``file_name`` in code-point order.  The
    lines are kept exactly as stored (headers, blanks and carriage returns
    included) and written, in line order, as one text file.  Returns
    ``(line_id, line_no, line)``.

    The first file is found by a global ``min`` (one row), so the sample is
    selected by an equality filter with no shuffle of the lines.
    """
    first = lines.agg(F.min("file_name")).scalar()
    sample = lines.where((F.col("file_name") == first) & (F.col("line_no") <= n)).select(
        "line_id", "line_no", "line"
    )
    # At most n rows reach one task, which writes them in order.  A shuffle
    # (not coalesce) keeps the scan and filter spread over all tasks.
    sample.repartition(1).sortWithinPartitions("line_no").select("line").write.mode("errorifexists").text(output_path)
    return sample
