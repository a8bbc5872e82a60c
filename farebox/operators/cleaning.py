"""Turn raw fare lines into typed trips, and account for every line dropped.

All functions take a DataFrame with one row per line and return a lazy
DataFrame.  The line column is ``line`` by default (the fare-lines table);
text read straight from files calls it ``value``.  Parsing is one
projection of built-in expressions, so a scan, the parse and the filter
run as one fused, code-generated stage with no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.functions.fare_line import (
    REJECT_REASONS,
    clean_line,
    is_header,
    reject_reason,
    split_fields,
    typed_fields,
)
from farebox.schema import FARE_COLUMNS, HEADER_FIRST_FIELD

_CLEAN = "_clean"
_FIELDS = "_fields"


def _split(lines: DataFrame, line_col: str, keep: Sequence[str]) -> DataFrame:
    """Keep columns plus the cleaned line and its fields, computed once."""
    cleaned = lines.select(*keep, clean_line(F.col(line_col)).alias(_CLEAN))
    return cleaned.select(*keep, _CLEAN, split_fields(F.col(_CLEAN)).alias(_FIELDS))


# The fields the reject reason needs; they are always parsed.
_CHECKED = ("pickup_datetime", "total_amount")


def _typed(lines: DataFrame, line_col: str, keep: Sequence[str], columns: Sequence[str] = FARE_COLUMNS) -> DataFrame:
    """Keep columns, the header flag, the reject reason and the typed ``columns``.

    One projection, so Spark computes each shared piece (a stripped amount,
    a parsed time) once per line.  Fields that are not asked for are not
    parsed at all.
    """
    split = _split(lines, line_col, keep)
    wanted = [c for c in FARE_COLUMNS if c in columns or c in _CHECKED]
    typed = split.select(*keep, _CLEAN, _FIELDS, *typed_fields(F.col(_FIELDS), wanted))
    reason = reject_reason(F.col(_CLEAN), F.col(_FIELDS), F.col("pickup_datetime"), F.col("total_amount"))
    out = [c for c in FARE_COLUMNS if c in columns]
    return typed.select(*keep, is_header(F.col(_FIELDS)).alias("is_header"), reason.alias("reason"), *out)


def fare_records(
    lines: DataFrame,
    line_col: str = "line",
    keep: Sequence[str] = ("line_id",),
    columns: Sequence[str] = FARE_COLUMNS,
) -> DataFrame:
    """Every line with its reject reason and its typed fields.

    Columns: ``keep``, ``is_header``, ``reason`` (null for a countable trip)
    and the fare fields named in ``columns`` (all eleven by default), in
    their schema order.

    The parsed row is emitted through a one-element ``inline`` generator.
    A filter on ``reason`` then stays above the parse: without the generator
    the optimizer pushes the filter below the projection by inlining the
    whole parse into it, so every line would be split and matched twice
    (about five times as much work on the line-loading jobs).
    """
    typed = _typed(lines, line_col, keep, columns)
    return typed.select(F.inline(F.array(F.struct(*typed.columns))))


def drop_header_rows(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Remove schema header lines wherever they sit; other lines stay as stored.

    A header is a line whose text before the first comma, without a leading
    U+FEFF and one trailing CR, is exactly ``medallion`` (case-sensitive and
    untrimmed): the same lines that :func:`parse_trips` leaves out.
    """
    return lines.where(F.substring_index(clean_line(line_col), ",", 1) != F.lit(HEADER_FIRST_FIELD))


def parse_trips(lines: DataFrame, line_col: str = "line", keep: Sequence[str] = ("line_id",)) -> DataFrame:
    """Split every non-header line into the eleven typed fare fields.

    Blank and short lines give a row too; a missing or unreadable value is
    null.  Fields after index 10 are ignored.
    """
    records = fare_records(lines, line_col, keep)
    return records.where(~F.col("is_header")).select(*keep, *FARE_COLUMNS)


def drop_malformed_rows(
    lines: DataFrame,
    line_col: str = "line",
    keep: Sequence[str] = ("line_id",),
    columns: Sequence[str] = FARE_COLUMNS,
) -> DataFrame:
    """Countable trips only: no header, at least eleven fields, a real pickup
    time and a finite total.  Other unreadable amounts become null and the
    trip stays.  Input made only of bad lines gives no rows and no error.

    ``columns`` names the fare fields to return (all eleven by default); a
    job that needs only a few of them skips parsing the rest.
    """
    records = fare_records(lines, line_col, keep, columns)
    out = [c for c in FARE_COLUMNS if c in columns]
    return records.where(F.col("reason").isNull()).select(*keep, *out)


def quarantine_lines(
    lines: DataFrame,
    line_col: str = "line",
    keep: Sequence[str] = ("line_id", "file_name", "line_no"),
) -> DataFrame:
    """Every line the loaders discard, as stored, with the first reason that applies."""
    records = fare_records(lines, line_col, [*keep, line_col], columns=())
    return records.where(F.col("reason").isNotNull()).select(*keep, line_col, "reason")


def line_quality_by_file(lines: DataFrame, line_col: str = "line", file_col: str = "file_name") -> DataFrame:
    """Per delivered file, the number of lines and the count of each outcome.

    One aggregation with map-side partial counts; the outcome counts add up
    to ``lines``.
    """
    typed = _typed(lines, line_col, [file_col], columns=())
    # Evaluated once per line (see fare_records), then counted many ways.
    outcomes = typed.select(F.inline(F.array(F.struct(file_col, "reason"))))
    counts = [F.count_if(F.col("reason") == F.lit(r)).alias(r) for r in REJECT_REASONS]
    return outcomes.groupBy(file_col).agg(
        F.count(F.lit(1)).alias("lines"),
        *counts,
        F.count_if(F.col("reason").isNull()).alias("valid"),
    )
