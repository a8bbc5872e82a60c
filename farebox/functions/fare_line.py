"""Column expressions that read one raw fare line.

A fare line is comma-separated text with no quoting and eleven positional
fields (see :mod:`farebox.schema`).  Everything here is a plain Spark
``Column`` built from ``pyspark.sql.functions``, so it runs inside
whole-stage code generation with no Python in the row path.

Rules shared by every loader:

* a leading U+FEFF and one trailing carriage return are removed first;
* a line whose first field is exactly ``medallion`` is a header;
* a line is valid when it has at least eleven fields, field 3 is a real
  date-time written exactly ``yyyy-MM-dd HH:mm:ss`` and field 10 is a
  finite number, rounded half away from zero to cents.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from farebox.schema import AMOUNT_TYPE, FARE_FIELDS, HEADER_FIRST_FIELD, MIN_FIELDS

# The accepted forms, stated as patterns.  parse_pickup and parse_amount
# accept exactly these (and only real times / values that fit the type)
# without running a regular expression per row.
# Written pickup time: exactly yyyy-MM-dd HH:mm:ss, ASCII digits only.
PICKUP_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
# A finite decimal number: optional sign, digits with an optional point,
# optional exponent.  ASCII digits only, so full-width digits do not parse.
FINITE_NUMBER_PATTERN = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# Characters treated as surrounding blanks of a number.
BLANKS = " \t"

# Reasons a fare line is rejected, in the order they are tested.
REJECT_REASONS = ("header", "blank", "short", "bad_pickup", "bad_total")


def clean_line(line: Column | str) -> Column:
    """Drop one leading U+FEFF and one trailing CR from a line.

    Plain prefix and suffix tests: several times cheaper per line than a
    regular expression replace.
    """
    line = F.col(line) if isinstance(line, str) else line
    no_bom = F.when(line.startswith("\ufeff"), F.substr(line, F.lit(2))).otherwise(line)
    return F.when(no_bom.endswith("\r"), F.substr(no_bom, F.lit(1), F.length(no_bom) - 1)).otherwise(no_bom)


def split_fields(cleaned: Column) -> Column:
    """Split a cleaned line on every comma, keeping empty trailing fields."""
    return F.split(cleaned, ",", -1)


def field(fields: Column, index: int) -> Column:
    """Zero-based field of a split line; null when the line is shorter."""
    return F.get(fields, index)


def is_header(fields: Column) -> Column:
    """True when the first field is exactly the schema header word."""
    return field(fields, 0) == F.lit(HEADER_FIRST_FIELD)


def strip_blanks(text: Column) -> Column:
    return F.trim(text, F.lit(BLANKS))


def parse_amount(text: Column) -> Column:
    """Dollars as ``decimal(18,2)``: a finite number rounded half away from zero.

    Anything else (``NaN``, ``Infinity``, ``$12.50``, ``n/a``, empty, quoted,
    too large for the type) becomes null.  Spark's string to decimal cast
    rounds half up on magnitude, which is half away from zero.

    The accepted texts are exactly those matching
    :data:`FINITE_NUMBER_PATTERN`.  The cast already follows that grammar
    except that it also takes non-ASCII digits (``１２``) and strips control
    characters at the ends, so those two cases are excluded with length
    tests instead of a regular expression, which is about four times as
    costly per value.
    """
    bare = strip_blanks(text)
    ascii_only = F.octet_length(bare) == F.length(bare)
    visible_ends = (F.ascii(bare) > 32) & (F.ascii(F.substring(bare, -1, 1)) > 32)
    return F.when(ascii_only & visible_ends, bare.try_cast(AMOUNT_TYPE))


def parse_pickup(text: Column) -> Column:
    """Wall-clock pickup time as ``timestamp_ntz``; null unless real and exact.

    Accepts exactly the texts matching :data:`PICKUP_PATTERN` that name a
    real time.  The cast rejects impossible dates such as 30 February but
    is lenient about layout (``2013``, ``2013-1-5``, a ``T``, fractions), so
    the time is printed back and must equal the text: Spark prints a
    wall-clock time as ``yyyy-MM-dd HH:mm:ss`` (nineteen characters, no
    fraction when there is none).  No time zone is involved, so a time
    inside a daylight-saving gap is kept as written.
    """
    parsed = text.try_cast("timestamp_ntz")
    exact = (F.length(text) == F.lit(19)) & (parsed.cast("string") == text)
    return F.when(exact, parsed)


def typed_fields(fields: Column, names=None) -> list[Column]:
    """The fare fields of a split line, typed and named (all eleven by default)."""
    out = []
    for index, (name, kind) in enumerate(FARE_FIELDS):
        if names is not None and name not in names:
            continue
        raw = field(fields, index)
        if kind == "text":
            out.append(raw.alias(name))
        elif kind == "pickup":
            out.append(parse_pickup(raw).alias(name))
        else:
            out.append(parse_amount(raw).alias(name))
    return out


def reject_reason(
    cleaned: Column,
    fields: Column,
    pickup: Column | None = None,
    total: Column | None = None,
) -> Column:
    """First reason a line is not a countable trip, or null for a valid line.

    ``pickup`` and ``total`` are the already parsed fields 3 and 10 when the
    caller has them, so they are not parsed twice.
    """
    pickup = parse_pickup(field(fields, 3)) if pickup is None else pickup
    total = parse_amount(field(fields, 10)) if total is None else total
    return (
        F.when(is_header(fields), F.lit("header"))
        .when(cleaned == F.lit(""), F.lit("blank"))
        .when(F.size(fields) < MIN_FIELDS, F.lit("short"))
        .when(pickup.isNull(), F.lit("bad_pickup"))
        .when(total.isNull(), F.lit("bad_total"))
    )
