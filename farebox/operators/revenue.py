"""Revenue totals over typed trips.

A trip counts when its pickup time and total are both present; repeated
rows count each time and zero or negative totals count.  Sums are exact:
``total_amount`` is a ``decimal(18,2)``, Spark sums it as ``decimal(28,2)``
and only the final sum becomes a double.  Every aggregate is a plain
``groupBy().agg()``, so Spark adds up each key inside every map task before
the shuffle; a key that holds a large share of all trips still sends only
one partial sum per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pickup_date(col: str | Column = "pickup_datetime") -> Column:
    """Calendar date of a wall-clock pickup time, with no time-zone shift."""
    col = F.col(col) if isinstance(col, str) else col
    return F.to_date(col).alias("pickup_date")


def exact_revenue(amount: str = "total_amount") -> Column:
    """Exact decimal sum of the amount, returned as a double."""
    return F.sum(F.col(amount)).cast("double").alias("revenue")


def counted_trips(trips: DataFrame) -> DataFrame:
    """Trips with a pickup time and a total; the filter reaches the scan."""
    return trips.where(F.col("pickup_datetime").isNotNull() & F.col("total_amount").isNotNull())


def project_date_amount(trips: DataFrame) -> DataFrame:
    """One ``(pickup_date, total_amount)`` row per counted trip."""
    return counted_trips(trips).select(pickup_date(), "total_amount")


def project_driver_amount(trips: DataFrame) -> DataFrame:
    """One ``(hack_license, total_amount)`` row per counted trip, id as stored."""
    return counted_trips(trips).select("hack_license", "total_amount")


def revenue_by(trips: DataFrame, *keys: str | Column) -> DataFrame:
    """Exact revenue per distinct key tuple of the counted trips.

    Keys are compared exactly; null and empty keys are groups of their own.
    """
    return counted_trips(trips).groupBy(*keys).agg(exact_revenue())


def revenue_by_date(trips: DataFrame) -> DataFrame:
    return revenue_by(trips, pickup_date())


def revenue_by_driver(trips: DataFrame) -> DataFrame:
    return revenue_by(trips, "hack_license")


def revenue_by_vehicle(trips: DataFrame) -> DataFrame:
    return revenue_by(trips, "medallion")


def revenue_by_date_and_driver(trips: DataFrame) -> DataFrame:
    return revenue_by(trips, pickup_date(), "hack_license")


def revenue_by_driver_and_vehicle(trips: DataFrame) -> DataFrame:
    return revenue_by(trips, "hack_license", "medallion")


def revenue_reconciliation(trips: DataFrame) -> DataFrame:
    """One row proving that date totals and driver totals hold the same money.

    A single scan feeds three grouping sets (by date, by driver and the grand
    total).  Spark expands each trip into the three sets and pre-aggregates
    them map-side, so one shuffle of partial sums carries all of it; a second,
    tiny step folds the per-group rows into one line.
    """
    counted = counted_trips(trips).select(pickup_date(), "hack_license", "total_amount")
    grouped = counted.groupingSets(
        [["pickup_date"], ["hack_license"], []], "pickup_date", "hack_license"
    ).agg(
        F.grouping_id().alias("set_id"),
        F.count(F.lit(1)).alias("trips"),
        F.sum("total_amount").alias("amount"),
    )
    # grouping_id bits: 1 = hack_license rolled up, 2 = pickup_date rolled up.
    by_date = F.col("set_id") == F.lit(1)
    by_driver = F.col("set_id") == F.lit(2)
    grand = F.col("set_id") == F.lit(3)
    return grouped.agg(
        F.coalesce(F.sum(F.when(grand, F.col("trips"))), F.lit(0)).cast("bigint").alias("trips"),
        F.sum(F.when(grand, F.col("amount"))).cast("double").alias("revenue"),
        F.sum(F.when(by_date, F.col("amount"))).cast("double").alias("date_revenue"),
        F.sum(F.when(by_driver, F.col("amount"))).cast("double").alias("driver_revenue"),
        F.count_if(by_date).alias("dates"),
        F.count_if(by_driver).alias("drivers"),
    )
