"""Patterns behind the totals: working shifts, implausible drivers, odd dates, lasting changes, repeats and restatements."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.operators.cleaning import fare_records
from farebox.operators.revenue import counted_trips, exact_revenue, pickup_date
from farebox.sources.tables import stored


def _driver_trips(trips: DataFrame) -> DataFrame:
    return counted_trips(trips).where(F.col("hack_license").isNotNull() & (F.col("hack_license") != F.lit("")))


def implausible_drivers(trips: DataFrame, max_trips: int = 100, max_vehicles: int = 2) -> DataFrame:
    """Drivers with more trips or vehicles on a date than one person could manage.

    A trip reported twice (same pickup time and vehicle) is one trip; revenue
    still counts every row.  Columns: ``hack_license``, ``implausible_days``,
    ``max_trips``, ``max_vehicles`` and ``revenue`` of all the driver's rows.

    A driver's rows of one date are brought together once and numbered by vehicle and
    time, so the last of them holds the date's counts.
    """
    day = Window.partitionBy("hack_license", "pickup_date")
    by_trip = day.orderBy("medallion", "pickup_datetime")
    counted = (
        _driver_trips(trips)
        .withColumn("pickup_date", pickup_date())
        .withColumns({"trips": F.dense_rank().over(by_trip), "last": F.lead(F.lit(True)).over(by_trip).isNull()})
        .withColumn("vehicles", F.dense_rank().over(day.orderBy("medallion")))
    )
    odd = F.count_if(F.col("last") & ((F.col("trips") > max_trips) | (F.col("vehicles") > max_vehicles)))
    return (
        counted.groupBy("hack_license")
        .agg(odd.alias("implausible_days"), F.max("trips").cast("long").alias("max_trips"), F.max("vehicles").cast("long").alias("max_vehicles"), exact_revenue())
        .where("implausible_days > 0")
    )


def _seconds(col: str) -> Column:
    """Wall-clock seconds since 1970, whatever the session's time zone."""
    return F.unix_date(F.to_date(col)).cast("long") * 86400 + F.hour(col) * 3600 + F.minute(col) * 60 + F.second(col)


def driver_shifts(trips: DataFrame, max_gap_seconds: int = 6 * 3600) -> DataFrame:
    """Each driver's trips as shifts; a longer gap than ``max_gap_seconds`` between pickups begins a new one.

    Trips within one stretch of that length always share a shift, so they are
    added up first: ordering a very busy driver's year takes a few thousand
    rows, not all trips.  Columns: ``hack_license``, ``shift_start``,
    ``shift_end``, ``trips``, ``vehicles``, ``revenue``.
    """
    stretch = F.floor(_seconds("pickup_datetime") / max_gap_seconds).alias("stretch")
    parts = _driver_trips(trips).groupBy("hack_license", stretch).agg(
        F.min("pickup_datetime").alias("start"), F.max("pickup_datetime").alias("end"),
        F.count(F.lit(1)).alias("trips"), F.collect_set("medallion").alias("vehicles"), F.sum("total_amount").alias("amount"),
    )
    order = Window.partitionBy("hack_license").orderBy("start")
    gap = F.col("start") - F.lag("end").over(order) > F.make_dt_interval(secs=F.lit(max_gap_seconds))
    numbered = parts.withColumn("new", F.coalesce(gap, F.lit(False)).cast("int")).withColumn("shift", F.sum("new").over(order))
    return numbered.groupBy("hack_license", "shift").agg(
        F.min("start").alias("shift_start"), F.max("end").alias("shift_end"), F.sum("trips").alias("trips"),
        F.size(F.array_distinct(F.flatten(F.collect_list("vehicles")))).cast("long").alias("vehicles"), exact_revenue("amount"),
    ).drop("shift")


def _calendar(days: DataFrame) -> DataFrame:
    """Every ``pickup_date`` from the first to the last one of ``days``."""
    span = days.agg(F.min("pickup_date").alias("first"), F.max("pickup_date").alias("last")).where("first is not null")
    return span.select(F.explode(F.sequence("first", "last")).alias("pickup_date"))


def unusual_revenue_dates(trips: DataFrame, low: float = 0.5, high: float = 1.5) -> DataFrame:
    """Dates whose revenue is below ``low`` or above ``high`` times the median of their weekday.

    Dates without trips between the first and the last one count with revenue
    0.  Columns: ``pickup_date``, ``trips``, ``revenue``, ``usual_revenue``.
    """
    days = counted_trips(trips).groupBy(pickup_date()).agg(F.count(F.lit(1)).alias("trips"), exact_revenue())
    dated = _calendar(days).join(days, "pickup_date", "left").fillna(0, ["trips", "revenue"]).withColumn("weekday", F.dayofweek("pickup_date"))
    usual = dated.groupBy("weekday").agg(F.percentile("revenue", F.lit(0.5)).alias("usual_revenue"))
    odd = (F.col("revenue") < low * F.col("usual_revenue")) | (F.col("revenue") > high * F.col("usual_revenue"))
    return dated.join(usual, "weekday").where(odd).select("pickup_date", "trips", "revenue", "usual_revenue")


def revenue_level_shifts(trips: DataFrame, days: int = 28, min_change: float = 0.1) -> DataFrame:
    """Dates from which daily revenue stays higher or lower than before, such as a fare rise.

    ``revenue_before`` is the mean daily revenue of the ``days`` dates before a date,
    ``revenue_after`` that of as many dates beginning with it, and ``change`` their
    ratio less 1.  A date counts if its change is ``min_change`` or more, up or down,
    and the largest within ``days - 1`` dates on either side (of equal ones, the first).
    Dates without trips have revenue 0; dates too near either end are not judged.

    Trips are added up per date first, so the one task that orders the dates gets a row for each.
    """
    daily = counted_trips(trips).groupBy(pickup_date()).agg(F.sum("total_amount").alias("amount"))
    dated = _calendar(daily).join(daily, "pickup_date", "left").fillna({"amount": 0})
    order = Window.partitionBy(F.lit(0)).orderBy("pickup_date")
    before, after = order.rowsBetween(-days, -1), order.rowsBetween(0, days - 1)
    mean = {name: F.when(F.count("amount").over(frame) == days, F.sum("amount").over(frame).cast("double") / days) for name, frame in (("revenue_before", before), ("revenue_after", after))}
    levels = dated.select("pickup_date", *[column.alias(name) for name, column in mean.items()])
    judged = levels.withColumn("change", F.when(F.col("revenue_before") > 0, F.col("revenue_after") / F.col("revenue_before") - 1))
    size = F.abs("change")
    largest = (size > F.coalesce(F.max(size).over(order.rowsBetween(1 - days, -1)), F.lit(-1.0))) & (size >= F.coalesce(F.max(size).over(order.rowsBetween(1, days - 1)), F.lit(-1.0)))
    return judged.withColumn("largest", largest).where(F.col("largest") & (size >= min_change)).select(F.col("pickup_date").alias("shift_date"), "revenue_before", "revenue_after", "change")


def _valid_lines(lines: DataFrame, keep: tuple[str, ...], columns: tuple[str, ...]) -> DataFrame:
    return fare_records(lines, keep=keep, columns=columns).where(F.col("reason").isNull())


def revenue_restatements(lines: DataFrame) -> DataFrame:
    """How each pickup date's revenue grew with every day on which files with its trips arrived.

    Columns: ``pickup_date``, ``arrival_date``, ``trips``, ``added_revenue`` and
    ``revenue_to_date``.
    """
    trips = _valid_lines(lines, ("arrived_at",), ("pickup_datetime", "total_amount"))
    added = trips.groupBy(pickup_date(), F.to_date("arrived_at").alias("arrival_date")).agg(F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("amount"))
    upto = Window.partitionBy("pickup_date").orderBy("arrival_date")
    return added.select(
        "pickup_date", "arrival_date", "trips", F.col("amount").cast("double").alias("added_revenue"), F.sum("amount").over(upto).cast("double").alias("revenue_to_date")
    )


def repeated_trip_reports(lines: DataFrame) -> DataFrame:
    """Trips (vehicle, driver and pickup time) on two or more valid lines, in whatever files.

    Columns: the three ids, ``reports``, ``files``, ``revenue`` as the revenue jobs
    count it, and ``last_total``, the total on the line with the largest id.

    Most trips are on one line only.  Counting hashes of the trips finds the others, so
    that only their lines are grouped; different trips with one hash are told apart then.
    The hashes are stored first, so Spark knows from their size how best to join them.
    """
    trip = ("medallion", "hack_license", "pickup_datetime")
    trips = _valid_lines(lines, ("file_name", "line_id"), (*trip, "total_amount")).withColumn("hash", F.xxhash64(*trip))
    again = stored(trips.groupBy("hash").count().where("count > 1").select("hash"), "repeated-trips")
    by_file = trips.join(again, "hash", "left_semi").groupBy(*trip, "file_name").agg(
        F.count(F.lit(1)).alias("reports"), F.sum("total_amount").alias("amount"), F.max(F.struct("line_id", "total_amount")).alias("last")
    )
    return by_file.groupBy(*trip).agg(
        F.sum("reports").alias("reports"), F.count(F.lit(1)).alias("files"), exact_revenue("amount"), F.max("last")["total_amount"].cast("double").alias("last_total")
    ).where("reports > 1")


def resent_file_pairs(lines: DataFrame) -> DataFrame:
    """Pairs of delivered files that share a trip, and the revenue counted again through the later one.

    Columns: ``earlier_file`` and ``later_file`` by arrival (then name),
    ``earlier_trips``, ``later_trips`` and ``shared_trips`` (different trips), and
    ``repeated_revenue`` over the later file's lines of shared trips.

    Trips in the same set of files are added up before files are paired, so the
    number of pairs made depends on the sets of files that occur, not on the trips.
    """
    trip = ("medallion", "hack_license", "pickup_datetime")
    # One shuffle by trip serves both groupings.
    reports = _valid_lines(lines, ("file_name",), (*trip, "total_amount")).select("file_name", *trip, "total_amount").repartition(*trip)
    by_file = reports.groupBy(*trip, "file_name").agg(F.sum("total_amount").alias("amount"))
    held = by_file.groupBy(*trip).agg(F.array_sort(F.collect_list(F.struct("file_name", "amount"))).alias("held"))
    shares = stored(
        held.select(F.col("held.file_name").alias("files"), F.inline("held"))
        .groupBy("files", "file_name").agg(F.count(F.lit(1)).alias("trips"), F.sum("amount").alias("amount")),
        "trips-by-files",
    )
    arrivals = lines.groupBy("file_name").agg(F.min("arrived_at").alias("arrived_at"))
    files = shares.groupBy("file_name").agg(F.sum("trips").alias("trips")).join(arrivals, "file_name")
    known = {side: files.select(F.col("file_name").alias(f"{side}_file"), F.col("trips").alias(f"{side}_trips"), F.struct("arrived_at", "file_name").alias(f"{side}_order")) for side in ("earlier", "later")}
    others = F.explode(F.array_remove("files", F.col("file_name")))
    pairs = shares.select(others.alias("earlier_file"), F.col("file_name").alias("later_file"), "trips", "amount").groupBy("earlier_file", "later_file")
    return (
        pairs.agg(F.sum("trips").alias("shared_trips"), F.sum("amount").cast("double").alias("repeated_revenue"))
        .join(known["earlier"], "earlier_file").join(known["later"], "later_file").where("earlier_order < later_order")
        .select("earlier_file", "later_file", "earlier_trips", "later_trips", "shared_trips", "repeated_revenue")
    )
