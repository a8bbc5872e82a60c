"""Data-quality and reporting views that decide whether totals can be trusted.

* ``arrival_lag_by_file`` shows how late each delivered file's trips are
  relative to the file's arrival, which sets the watermark delay of the
  streaming daily revenue and flags resent or overdue deliveries.
* ``driver_id_variants`` finds driver ids that differ only in case, blanks or
  invisible characters.  Ids are compared exactly everywhere else, so such
  variants split one driver's revenue; this view shows by how much.
* ``revenue_by_month`` rolls daily revenue up to calendar months with the
  number of trips, the report a monthly delivery is checked against.
* ``total_mismatch_by_month`` counts trips whose total differs from the sum
  of fare, surcharge, tax, tip and tolls.  Revenue always uses the total as
  given; this shows how far the two readings drift apart.
* ``revenue_by_payment_type`` splits revenue and tips by payment method,
  folding stray spellings of the codes together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.operators.cleaning import fare_records
from farebox.operators.revenue import counted_trips

# Characters removed when comparing driver ids loosely: zero-width space,
# zero-width non-joiner, zero-width joiner, word joiner and byte-order mark.
INVISIBLE_CHARACTERS = "\u200b\u200c\u200d\u2060\ufeff"

# Full-width forms U+FF01..U+FF5E and the ASCII characters U+0021..U+007E
# they stand for, in the same order (a fixed offset of 0xFEE0).
FULL_WIDTH = "".join(chr(c) for c in range(0xFF01, 0xFF5F))
HALF_WIDTH = "".join(chr(c) for c in range(0x21, 0x7F))
# Payment methods written out in words, and the codes they stand for.
PAYMENT_WORDS = {"CASH": "CSH", "CARD": "CRD"}


def arrival_lag_by_file(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Per delivered file: its arrival, trip span and how late its trips are.

    A monthly file covers the month before the one it arrives in; a trip
    picked up before that month is late.  Columns: ``file_name``,
    ``arrived_at``, ``trips`` (valid lines; 0 for a file without any), ``first_pickup``,
    ``last_pickup``, ``max_lag_days`` (days from the earliest pickup to
    arrival) and ``late_trips``.
    """
    records = fare_records(lines, line_col, keep=("file_name", "arrived_at"), columns=("pickup_datetime",))
    valid = F.col("reason").isNull()
    pickup = F.when(valid, F.col("pickup_datetime"))
    covered_month = F.add_months(F.trunc(F.to_date("arrived_at"), "month"), -1)
    is_late = F.trunc(F.to_date(pickup), "month") < covered_month
    return records.groupBy("file_name").agg(
        F.min("arrived_at").alias("arrived_at"),
        F.count_if(valid).alias("trips"),
        F.min(pickup).alias("first_pickup"),
        F.max(pickup).alias("last_pickup"),
        F.max(F.datediff(F.to_date("arrived_at"), F.to_date(pickup))).alias("max_lag_days"),
        F.count_if(is_late).alias("late_trips"),
    )


def loose_driver_id(col: str | Column = "hack_license") -> Column:
    """A driver id with case, surrounding whitespace and invisible characters ignored."""
    col = F.col(col) if isinstance(col, str) else col
    visible = F.translate(col, INVISIBLE_CHARACTERS, "")
    return F.upper(F.regexp_replace(visible, r"\A[ \t]+|[ \t]+\z", ""))


def driver_id_variants(trips: DataFrame) -> DataFrame:
    """Driver ids written in more than one way, with what each spelling earned.

    One row per exact id whose loose form (see :func:`loose_driver_id`) is
    shared with another exact id: ``driver_key`` (the loose form),
    ``hack_license`` (as written), ``trips``, ``revenue`` and ``spellings``
    (exact ids with that key).  Empty and null ids are left out.

    Trips are first totalled per exact id (partial aggregation), so the
    window that counts spellings sees one row per spelling, never a
    driver's trips.
    """
    counted = counted_trips(trips).where(F.col("hack_license").isNotNull() & (F.col("hack_license") != F.lit("")))
    per_id = counted.groupBy("hack_license").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("total_amount").cast("double").alias("revenue"),
    )
    keyed = per_id.select(loose_driver_id().alias("driver_key"), "hack_license", "trips", "revenue").where(
        F.col("driver_key") != F.lit("")
    )
    spellings = F.count(F.lit(1)).over(Window.partitionBy("driver_key"))
    return keyed.select("*", spellings.alias("spellings")).where(F.col("spellings") > 1)


def revenue_by_month(trips: DataFrame) -> DataFrame:
    """Exact revenue and trip count per calendar month of pickup."""
    month = F.trunc(F.to_date("pickup_datetime"), "month").alias("pickup_month")
    return (
        counted_trips(trips)
        .groupBy(month)
        .agg(F.count(F.lit(1)).alias("trips"), F.sum("total_amount").cast("double").alias("revenue"))
    )


def total_mismatch_by_month(trips: DataFrame) -> DataFrame:
    """Per pickup month: trips whose total is not the sum of its parts.

    Only counted trips with all five other amounts present are compared.
    Columns: ``pickup_month``, ``compared`` (trips compared),
    ``mismatched`` and ``difference`` (exact sum of total minus parts, as a
    double).
    """
    parts = ["fare_amount", "surcharge", "mta_tax", "tip_amount", "tolls_amount"]
    complete = counted_trips(trips)
    for part in parts:
        complete = complete.where(F.col(part).isNotNull())
    gap = F.col("total_amount") - sum((F.col(p) for p in parts[1:]), F.col(parts[0]))
    month = F.trunc(F.to_date("pickup_datetime"), "month").alias("pickup_month")
    return complete.groupBy(month).agg(
        F.count(F.lit(1)).alias("compared"),
        F.count_if(gap != F.lit(0)).alias("mismatched"),
        F.sum(gap).cast("double").alias("difference"),
    )


def payment_code(col: str | Column = "payment_type") -> Column:
    """A payment type as its code: full-width letters made ASCII, blanks
    trimmed, upper case, and the spelled-out words mapped to their codes."""
    col = F.col(col) if isinstance(col, str) else col
    code = F.upper(F.trim(F.translate(col, FULL_WIDTH, HALF_WIDTH)))
    for word, short in PAYMENT_WORDS.items():
        code = F.when(code == F.lit(word), F.lit(short)).otherwise(code)
    return code


def revenue_by_payment_type(trips: DataFrame) -> DataFrame:
    """Exact revenue, tips and trips per payment code of the counted trips.

    Stray spellings (``Crd``, a padded ``CRD``, full-width ``ＣＲＤ``, ``cash``) count
    with their code; a missing payment type is a group of its own.
    """
    return (
        counted_trips(trips)
        .groupBy(payment_code().alias("payment_type"))
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.sum("total_amount").cast("double").alias("revenue"),
            F.sum("tip_amount").cast("double").alias("tips"),
        )
    )
