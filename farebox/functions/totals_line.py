"""Column expressions that read one saved ``id<TAB>revenue`` line.

Field 0 is the key as written (the whole line when it has no tab, the
empty string for a blank line).  Field 1, without surrounding blanks, is a
double in the form a JVM prints it: plain or exponent notation, ``NaN``,
``Infinity`` or ``-Infinity``.  A missing or unreadable field 1 is a null
revenue.  Further fields are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from farebox.functions.fare_line import strip_blanks

# A printed double: decimal or exponent form, or the special values.
DOUBLE_PATTERN = r"\A[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|Infinity)\z"

# Reasons a saved total is skipped by ranking, in the order they are tested.
REJECT_REASONS = ("empty_id", "missing_revenue", "bad_revenue", "nan_revenue")


def split_total(line: Column | str) -> Column:
    line = F.col(line) if isinstance(line, str) else line
    return F.split(line, "\t", -1)


def split_written_total(line: Column | str) -> Column:
    """Key and revenue of a line that :func:`format_total` wrote; the key may hold tabs."""
    line = F.col(line) if isinstance(line, str) else line
    revenue = F.substring_index(line, "\t", -1)
    return F.array(F.left(line, F.length(line) - F.length(revenue) - F.lit(1)), revenue)


def total_key(fields: Column) -> Column:
    return F.get(fields, 0)


def parse_revenue(text: Column) -> Column:
    """A printed double, or null when missing or not a number."""
    bare = strip_blanks(text)
    return F.when(bare.rlike(DOUBLE_PATTERN), bare.try_cast("double"))


def total_revenue(fields: Column) -> Column:
    return parse_revenue(F.get(fields, 1))


def total_reject_reason(fields: Column) -> Column:
    """First reason a saved total cannot be ranked, or null when it can."""
    revenue = total_revenue(fields)
    return (
        F.when(total_key(fields) == F.lit(""), F.lit("empty_id"))
        .when(F.size(fields) < 2, F.lit("missing_revenue"))
        .when(revenue.isNull(), F.lit("bad_revenue"))
        .when(F.isnan(revenue), F.lit("nan_revenue"))
    )


def format_total(key: Column, revenue: Column) -> Column:
    """``key<TAB>revenue`` with the revenue printed so it reads back exactly.

    Spark prints a double with the shortest digits that read back to the
    same value (``1.23456789E7`` from ten million up).  Null parts print
    as empty text so the tab never shifts.  A key with a newline would turn
    into two lines, so writing one fails.
    """
    text = F.coalesce(key.cast("string"), F.lit(""))
    refused = F.raise_error(F.lit("a key that holds a newline cannot be saved as a text line")).cast("string")
    return F.concat(
        F.when(F.contains(text, F.lit("\n")), refused).otherwise(text),
        F.lit("\t"),
        F.coalesce(revenue.cast("string"), F.lit("")),
    )
