"""A trip table laid out so that one driver's trips, or one week's, lie in few files.

Drivers and pickup dates are each cut into ranges with about equally many trips.
Every pair of a driver range and a date range is a tile, kept as a file of its own.
A driver's trips then lie in one column of tiles and a week's in one or two rows,
and the same copy of the data serves both lookups.  The ranges of every tile are
saved next to the trips, so a lookup opens only the files it needs.
"""

from __future__ import annotations

import math
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.schema import FARE_COLUMNS, TRIP_SCHEMA

_RANGES = "tile int, min_hack_license string, max_hack_license string, min_pickup_datetime timestamp_ntz, max_pickup_datetime timestamp_ntz"
# Rows drawn to choose the ranges; more make the files more even.
SAMPLE_ROWS = 20_000


def _cuts(values: list, parts: int) -> list:
    """Up to ``parts - 1`` different values that cut ``values`` into about equal parts."""
    values = sorted(v for v in values if v is not None)
    return sorted({values[len(values) * k // parts] for k in range(1, parts)}) if values else []


def _range_number(column: Column, cuts: list, kind: str) -> Column:
    """How many ``cuts`` are not above the value; 0 for null."""
    listed = F.array(*[F.lit(c) for c in cuts]).cast(f"array<{kind}>")
    return F.size(F.filter(listed, lambda cut: F.coalesce(cut <= column, F.lit(False))))


def write_clustered_trips(trips: DataFrame, path: str, files: int = 64, seed: int = 2013) -> None:
    """Write every row of ``trips`` to the new folder ``path`` in about ``files`` tiles.

    Choose ``files`` so that one holds some hundred megabytes: a task writes a tile.
    """
    side = max(1, math.isqrt(files))
    rows = trips.count()
    drawn = trips.select("hack_license", F.to_date("pickup_datetime").alias("day")).sample(min(1.0, SAMPLE_ROWS / max(rows, 1)), seed).toPandas()
    driver = _range_number(F.col("hack_license"), _cuts(drawn["hack_license"].tolist(), side), "string")
    day = _range_number(F.to_date("pickup_datetime"), _cuts(drawn["day"].tolist(), max(1, files // side)), "date")
    tiled = trips.select(*FARE_COLUMNS, (driver * files + day).alias("tile"))
    tiled.repartition(files, "tile").sortWithinPartitions("tile", "hack_license", "pickup_datetime").write.partitionBy("tile").mode("errorifexists").parquet(f"{path}/trips")
    written = trips.sparkSession.read.schema(tiled.schema).parquet(f"{path}/trips")
    spans = [f(c).alias(f"{name}_{c}") for c in ("hack_license", "pickup_datetime") for name, f in (("min", F.min), ("max", F.max))]
    written.groupBy("tile").agg(*spans).coalesce(1).write.mode("errorifexists").parquet(f"{path}/ranges")


def read_clustered_trips(spark: SparkSession, path: str) -> DataFrame:
    """All trips of the table, with the eleven fare columns."""
    return spark.read.schema(TRIP_SCHEMA).parquet(f"{path}/trips").select(*FARE_COLUMNS)


def _lookup(spark: SparkSession, path: str, needed: Column, wanted: Column) -> DataFrame:
    tiles = [r["tile"] for r in spark.read.schema(_RANGES).parquet(f"{path}/ranges").where(needed).select("tile").collect()]
    if not tiles:
        return spark.createDataFrame([], TRIP_SCHEMA)
    return spark.read.schema(TRIP_SCHEMA).parquet(*[f"{path}/trips/tile={tile}" for tile in tiles]).where(wanted)


def trips_of_driver(spark: SparkSession, path: str, hack_license: str) -> DataFrame:
    """All trips of one driver, from the files whose range holds the id."""
    driver = F.lit(hack_license)
    return _lookup(spark, path, driver.between(F.col("min_hack_license"), F.col("max_hack_license")), F.col("hack_license") == driver)


def trips_of_week(spark: SparkSession, path: str, day: date) -> DataFrame:
    """All trips picked up in the week (Monday to Sunday) of ``day``, from the files whose range overlaps it."""
    monday = day - timedelta(days=day.weekday())
    first, after = (F.lit(d).cast("timestamp_ntz") for d in (monday, monday + timedelta(days=7)))
    pickup = F.col("pickup_datetime")
    return _lookup(spark, path, (F.col("min_pickup_datetime") < after) & (F.col("max_pickup_datetime") >= first), (pickup >= first) & (pickup < after))
