"""Small summaries per date that answer later questions without reading the trips again.

A summary table only ever grows: trips of new dates, and late trips of old ones, are
summarised on their own and appended.  Distinct drivers are kept as HyperLogLog
sketches, fares as the number of trips at every fare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.operators.revenue import counted_trips, pickup_date

# 2**14 registers: a standard error of 0.8%, 16 KB a date at most.
SKETCH_BITS = 14


def driver_sketches(trips: DataFrame) -> DataFrame:
    """``pickup_date`` and ``drivers``, a sketch of the driver ids of its counted trips.

    Null ids are left out; the empty id counts as one driver.
    """
    # Sketches pass over empty texts, so every id gets a character in front.
    driver = F.concat(F.lit("="), "hack_license")
    return counted_trips(trips).groupBy(pickup_date()).agg(F.hll_sketch_agg(driver, SKETCH_BITS).alias("drivers"))


def periods_ending_daily(sketches: DataFrame, days: int = 28) -> DataFrame:
    """For every date of ``sketches``, the period of ``days`` dates that ends with it."""
    return sketches.select(F.date_sub("pickup_date", days - 1).alias("period_start"), F.col("pickup_date").alias("period_end")).distinct()


def distinct_drivers(sketches: DataFrame, periods: DataFrame) -> DataFrame:
    """Estimated distinct drivers (``drivers``) of every one of ``periods`` (``period_start``, ``period_end``, both included).

    Several sketches of a date are merged, and a driver of several dates counts once.  A
    period without trips has 0 drivers; repeated periods give one row.
    """
    asked = periods.select("period_start", "period_end").distinct()
    dates = asked.select("*", F.explode(F.sequence("period_start", "period_end")).alias("pickup_date"))
    merged = dates.join(sketches, "pickup_date").groupBy("period_start", "period_end").agg(F.hll_sketch_estimate(F.hll_union_agg("drivers")).alias("found"))
    return asked.join(merged, ["period_start", "period_end"], "left").select("period_start", "period_end", F.coalesce("found", F.lit(0)).cast("double").alias("drivers"))


def fare_counts(trips: DataFrame) -> DataFrame:
    """``pickup_date``, ``fare_amount`` and ``trips``: how many counted trips of a date had each fare."""
    return counted_trips(trips).where(F.col("fare_amount").isNotNull()).groupBy(pickup_date(), "fare_amount").agg(F.count(F.lit(1)).alias("trips"))


def fare_quantiles_by_month(counts: DataFrame) -> DataFrame:
    """Exact median, 90% and 99% fares of every month, from :func:`fare_counts` rows.

    Each is the least fare that so many percent of the month's trips do not exceed.
    The window of a month orders its different fares, never its trips.
    """
    monthly = counts.groupBy(F.trunc("pickup_date", "month").alias("month"), "fare_amount").agg(F.sum("trips").alias("trips"))
    month = Window.partitionBy("month")
    upto = monthly.select("month", "fare_amount", F.sum("trips").over(month.orderBy("fare_amount")).alias("upto"), F.sum("trips").over(month).alias("trips"))
    share = {"median_fare": 50, "p90_fare": 90, "p99_fare": 99}
    return upto.groupBy("month", "trips").agg(*[F.min(F.when(F.col("upto") * 100 >= F.col("trips") * percent, F.col("fare_amount"))).alias(name) for name, percent in share.items()])
