"""Readers for the Parquet tables of a warehouse folder.

A warehouse folder holds one Parquet table per name, ``<folder>/<name>.parquet``.
Readers return lazy DataFrames; callers select only the columns they need so
that the scan reads just those columns and receives their filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farebox.schema import FARE_LINES, TOTAL_LINES, TRIP_FARES
from farebox.session import shared_output_path


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def read_trip_fares(spark: SparkSession, folder: str) -> DataFrame:
    """Typed fare records: the eleven fields of :data:`farebox.schema.TRIP_SCHEMA`."""
    return read_table(spark, folder, TRIP_FARES)


def read_fare_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw fare lines: ``line_id, file_name, line_no, arrived_at, line``."""
    return read_table(spark, folder, FARE_LINES)


def read_total_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Saved total lines: ``line_id, file_name, line_no, line``."""
    return read_table(spark, folder, TOTAL_LINES)


def stored(df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """``df`` written once to ``path``, or to a fresh shared folder, and read back.

    Steps that use it twice read the written rows, also after an executor is lost.
    """
    path = path or shared_output_path(df.sparkSession, name)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
