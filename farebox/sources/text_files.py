"""Line-oriented text sources and sinks.

Delivered fare files and saved totals are plain text.  Reading goes through
Spark's text source, which splits files into tasks and skips a byte-order mark
at the start of a file.  Lines end with LF or CRLF; a CR elsewhere belongs to its line.  The source
file of each line comes from the hidden ``_metadata`` column, so no Python
touches the rows.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _as_list(paths: str | Iterable[str]) -> list[str]:
    # A comma inside one string is part of the path for Spark; callers who
    # mean several paths pass a list.
    return [paths] if isinstance(paths, str) else list(paths)


def without_trailing_cr(line: Column) -> Column:
    """A line that ended with CRLF, without the CR that is left of it."""
    return F.when(F.endswith(line, F.lit("\r")), F.expr("substring(value, 1, length(value) - 1)")).otherwise(line)


def read_lines(spark: SparkSession, paths: str | Iterable[str], recursive: bool = False) -> DataFrame:
    """Every line of every file under ``paths`` (folders, files or globs).

    Columns: ``file_path`` (full URI), ``file_name`` (last path part),
    ``file_modified`` (modification time of the file) and ``value`` (the
    line without its terminator).  Blank lines and repeats are kept.
    """
    reader = spark.read.format("text").option("lineSep", "\n")
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    df = reader.load(_as_list(paths))
    return df.select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("file_modified"),
        without_trailing_cr(F.col("value")).alias("value"),
    )


def scan_trip_lines(spark: SparkSession, paths: str | Iterable[str]) -> DataFrame:
    """Delivered fare files as rows ``(file_name, value)``, one per line.

    Nothing is parsed, trimmed or dropped: the row count equals the number
    of lines in the files.
    """
    return read_lines(spark, paths).select("file_name", "value")


def write_lines(lines: DataFrame, path: str, column: str | Column = "value") -> None:
    """Write one text line per row into a new folder; fail if it exists."""
    lines.select(F.col(column) if isinstance(column, str) else column).write.mode("errorifexists").text(path)
