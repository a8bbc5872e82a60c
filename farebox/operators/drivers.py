"""Drivers behind the totals: misread ids, fleets that share vehicles, and how revenue is spread."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.operators.components import connected_components
from farebox.operators.ranking import with_positions
from farebox.operators.revenue import counted_trips, exact_revenue
from farebox.sources.tables import stored


def named_driver_trips(trips: DataFrame) -> DataFrame:
    """Counted trips with a driver id that is neither null nor empty."""
    return counted_trips(trips).where(F.col("hack_license").isNotNull() & (F.col("hack_license") != F.lit("")))


def _without_one(text: str, at: Column) -> Column:
    return F.concat(F.substr(F.col(text), F.lit(1), at - 1), F.substr(F.col(text), at + 1))


def one_character_apart(ids: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` of different ``id`` values that one replaced, added or removed character tells apart.

    Ids are never compared with all others.  Two ids of one length differ in
    character i alone exactly when they agree without it, so they meet under the
    hash of i and the rest.  An id that lacks one character of another meets it
    under the hash of what the other is without that character.  Characters are
    code points.  An id of n characters has 2n hashes, and making them reads n*n characters.
    """
    places = F.sequence(F.lit(1), F.length("id"))
    replaced = ids.select("id", F.explode(F.transform(places, lambda i: F.xxhash64(i, _without_one("id", i)))).alias("key"))
    removed = ids.select("id", F.explode(F.array_distinct(F.transform(places, lambda i: F.xxhash64(_without_one("id", i))))).alias("key"))
    same_length = replaced.select(F.col("id").alias("a"), "key").join(replaced.select(F.col("id").alias("b"), "key"), "key").where("a < b")
    shorter = removed.select(F.col("id").alias("a"), "key").join(ids.select(F.col("id").alias("b"), F.xxhash64("id").alias("key")), "key")
    # Equal hashes of different texts are next to impossible; the distance rules them out.
    return same_length.select("a", "b").unionByName(shorter.select("a", "b")).where(F.levenshtein("a", "b", 1) == 1)


def misread_driver_ids(trips: DataFrame) -> DataFrame:
    """Driver ids one character apart, and the revenue that they may split between them.

    One row per pair: ``hack_license`` has more counted trips (of equal ones, it is
    the smaller id), ``misread_license`` is the other; then ``trips``,
    ``misread_trips``, ``revenue`` and ``misread_revenue``.
    """
    totals = stored(
        named_driver_trips(trips).groupBy(F.col("hack_license").alias("id")).agg(F.count(F.lit(1)).alias("trips"), exact_revenue()), "driver-totals"
    )
    pairs = one_character_apart(totals.select("id"))
    sides = [totals.select(F.col("id").alias(side), F.struct(F.negative("trips").alias("order"), "id", "trips", "revenue").alias(f"{side}_total")) for side in "ab"]
    both = pairs.join(sides[0], "a").join(sides[1], "b")
    likely, misread = F.least("a_total", "b_total"), F.greatest("a_total", "b_total")
    return both.select(likely.alias("likely"), misread.alias("misread")).select(
        F.col("likely.id").alias("hack_license"), F.col("misread.id").alias("misread_license"),
        F.col("likely.trips").alias("trips"), F.col("misread.trips").alias("misread_trips"),
        F.col("likely.revenue").alias("revenue"), F.col("misread.revenue").alias("misread_revenue"),
    )


# A vehicle's node sorts before every driver's, so a group's root is its smallest medallion.
_VEHICLE, _DRIVER = "0", "1"


def shared_vehicle_groups(trips: DataFrame, members_path: str, min_trips: int = 10) -> DataFrame:
    """Groups of drivers and vehicles that regular shared use links, directly or through others.

    A driver and a vehicle are linked by ``min_trips`` counted trips together, so a
    car borrowed once does not join two fleets.  The group of every linked driver and
    vehicle is written to ``members_path`` (``group_id``, ``kind``, ``id``).

    Columns: ``group_id`` (the smallest medallion), ``drivers``, ``vehicles``,
    ``trips`` and ``revenue`` of the linked pairs.
    """
    together = named_driver_trips(trips).where(F.col("medallion") != F.lit("")).groupBy("medallion", "hack_license")
    pairs = stored(together.agg(F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("amount")).where(F.col("trips") >= min_trips), "regular-pairs")
    links = pairs.select(F.concat(F.lit(_VEHICLE), "medallion").alias("a"), F.concat(F.lit(_DRIVER), "hack_license").alias("b"))
    kind = F.when(F.col("node").startswith(_VEHICLE), F.lit("vehicle")).otherwise(F.lit("driver"))
    grouped = connected_components(links).select(F.substr("root", F.lit(2)).alias("group_id"), kind.alias("kind"), F.substr("node", F.lit(2)).alias("id"))
    members = stored(grouped, "shared-vehicle-groups", members_path)
    sizes = members.groupBy("group_id").agg(F.count_if(F.col("kind") == "driver").alias("drivers"), F.count_if(F.col("kind") == "vehicle").alias("vehicles"))
    vehicles = members.where(F.col("kind") == "vehicle").select("group_id", F.col("id").alias("medallion"))
    totals = pairs.join(vehicles, "medallion").groupBy("group_id").agg(F.sum("trips").alias("trips"), exact_revenue("amount"))
    return sizes.join(totals, "group_id")


def driver_earnings_deciles(trips: DataFrame) -> DataFrame:
    """Revenue of each tenth of all drivers, ordered by revenue and then id; decile 10 earns the most.

    Columns: ``decile``, ``drivers``, ``min_revenue``, ``max_revenue``, ``revenue``
    and ``share`` of the revenue of all drivers (null if that is 0).
    """
    totals = named_driver_trips(trips).groupBy("hack_license").agg(F.sum("total_amount").alias("amount"))
    placed = with_positions(totals, "amount", "hack_license")
    decile = F.ceil(10 * F.col("position") / F.col("rows")).cast("int")
    tenths = placed.groupBy(decile.alias("decile")).agg(
        F.count(F.lit(1)).alias("drivers"), F.min("amount").alias("low"), F.max("amount").alias("high"), F.sum("amount").alias("amount")
    )
    every = F.sum("amount").over(Window.partitionBy(F.lit(1))).cast("double")  # over ten rows at most
    revenue = F.col("amount").cast("double")
    return tenths.select(
        "decile", "drivers", F.col("low").cast("double").alias("min_revenue"), F.col("high").cast("double").alias("max_revenue"),
        revenue.alias("revenue"), F.try_divide(revenue, every).alias("share"),
    )
