"""Named queries over a warehouse folder of Parquet tables.

Every function takes ``(spark, tables_dir)`` and returns a lazy DataFrame
over ``<tables_dir>/<table>.parquet``.  Queries that write (tables, totals
files) also take an output folder; without one they use a fresh folder
under the cluster's shared checkpoint folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.operators import cleaning, drivers, patterns, quality, ranking, release, revenue, summaries, totals
from farebox.plans import jobs
from farebox.session import shared_output_path
from farebox.sources.clustered_trips import read_clustered_trips, write_clustered_trips
from farebox.sources.tables import read_fare_lines, read_total_lines, read_trip_fares, stored
from farebox.sources.totals_tsv import read_date_totals_tsv, read_totals_tsv, write_totals_tsv

TOP_K = 5
SHARDS = 8


def _out(spark: SparkSession, output_path: str | None, name: str) -> str:
    return output_path or shared_output_path(spark, name)


# Typed fares -------------------------------------------------------------


def revenue_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact revenue per pickup date (question one on typed fares)."""
    return revenue.revenue_by_date(read_trip_fares(spark, tables_dir))


def revenue_by_driver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact revenue per driver id across all vehicles."""
    return revenue.revenue_by_driver(read_trip_fares(spark, tables_dir))


def revenue_by_vehicle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact revenue per vehicle (medallion) across all its drivers."""
    return revenue.revenue_by_vehicle(read_trip_fares(spark, tables_dir))


def revenue_by_date_and_driver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact revenue per pickup date and driver: the input of daily rankings."""
    return revenue.revenue_by_date_and_driver(read_trip_fares(spark, tables_dir))


def revenue_by_driver_and_vehicle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact revenue per driver and vehicle pair."""
    return revenue.revenue_by_driver_and_vehicle(read_trip_fares(spark, tables_dir))


def project_date_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each counted trip reduced to its pickup date and total."""
    return revenue.project_date_amount(read_trip_fares(spark, tables_dir))


def project_driver_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each counted trip reduced to its driver id and total."""
    return revenue.project_driver_amount(read_trip_fares(spark, tables_dir))


def revenue_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row showing date totals and driver totals hold the same money."""
    return revenue.revenue_reconciliation(read_trip_fares(spark, tables_dir))


def _ranked_ids(df: DataFrame, key: str) -> DataFrame:
    # Null and empty ids are not ranked; an id of blanks only is.
    return df.where(F.col(key).isNotNull() & (F.col(key) != F.lit("")))


def top_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five drivers with the most revenue, smallest first (question two)."""
    by_driver = _ranked_ids(revenue.revenue_by_driver(read_trip_fares(spark, tables_dir)), "hack_license")
    return ranking.top_k_totals(by_driver, "hack_license", TOP_K)


def top_vehicles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five vehicles with the most revenue."""
    by_vehicle = _ranked_ids(revenue.revenue_by_vehicle(read_trip_fares(spark, tables_dir)), "medallion")
    return ranking.top_k_totals(by_vehicle, "medallion", TOP_K)


def top_k_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five pickup dates with the most revenue, smallest first."""
    by_date = revenue.revenue_by_date(read_trip_fares(spark, tables_dir))
    return ranking.top_k_totals(by_date, "pickup_date", TOP_K)


def top_drivers_per_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each pickup date, the five drivers with the most revenue that day."""
    daily = _ranked_ids(revenue.revenue_by_date_and_driver(read_trip_fares(spark, tables_dir)), "hack_license")
    return ranking.top_k_per_group(daily, ["pickup_date"], "hack_license", TOP_K)


def implausible_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drivers with more trips or vehicles in a day than one person could manage."""
    return patterns.implausible_drivers(read_trip_fares(spark, tables_dir))


def driver_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Working shifts of every driver with their revenue."""
    return patterns.driver_shifts(read_trip_fares(spark, tables_dir))


def unusual_revenue_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dates whose revenue is far from usual for their weekday."""
    return patterns.unusual_revenue_dates(read_trip_fares(spark, tables_dir))


def revenue_level_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dates from which daily revenue stays higher or lower than before."""
    return patterns.revenue_level_shifts(read_trip_fares(spark, tables_dir))


def misread_driver_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Driver ids one character apart, and the revenue that they may split."""
    return drivers.misread_driver_ids(read_trip_fares(spark, tables_dir))


def shared_vehicle_groups(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Drivers and vehicles linked by regular shared use: the members written as a table, each group's revenue returned."""
    return drivers.shared_vehicle_groups(read_trip_fares(spark, tables_dir), _out(spark, output_path, "shared_vehicle_groups"))


def driver_earnings_deciles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How revenue is spread over all drivers, by tenths."""
    return drivers.driver_earnings_deciles(read_trip_fares(spark, tables_dir))


def distinct_drivers_any_period(
    spark: SparkSession, tables_dir: str, output_path: str | None = None, periods: DataFrame | None = None
) -> DataFrame:
    """Estimated distinct drivers of every period, from a sketch per date that is stored first.

    Without ``periods`` there is one for each date with trips: the 28 dates that end with it.
    """
    sketches = stored(summaries.driver_sketches(read_trip_fares(spark, tables_dir)), "driver_sketches", output_path)
    return summaries.distinct_drivers(sketches, summaries.periods_ending_daily(sketches) if periods is None else periods)


def fare_quantiles_by_month(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Median and high fares of every month, from the fare counts of each date that are stored first."""
    counts = stored(summaries.fare_counts(read_trip_fares(spark, tables_dir)), "fare_counts", output_path)
    return summaries.fare_quantiles_by_month(counts)


def clustered_trip_table(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """All typed trips, stored so that one driver's or one week's lie in few files, and read back."""
    out = _out(spark, output_path, "clustered_trips")
    write_clustered_trips(read_trip_fares(spark, tables_dir), out)
    return read_clustered_trips(spark, out)


def share_safe_trip_table(spark: SparkSession, tables_dir: str, output_path: str | None = None, secret: bytes | None = None) -> DataFrame:
    """The counted trips under new vehicle and driver ids, written and read back."""
    return stored(release.share_safe_trips(read_trip_fares(spark, tables_dir), secret), "share_safe_trips", output_path)


def resent_file_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered files that repeat trips of an earlier file, and the revenue counted again."""
    return patterns.resent_file_pairs(read_fare_lines(spark, tables_dir))


def revenue_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each date's revenue as later files arrived."""
    return patterns.revenue_restatements(read_fare_lines(spark, tables_dir))


def repeated_trip_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips reported on more than one line."""
    return patterns.repeated_trip_reports(read_fare_lines(spark, tables_dir))


def revenue_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact revenue and trips per calendar month of pickup."""
    return quality.revenue_by_month(read_trip_fares(spark, tables_dir))


def revenue_by_payment_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, tips and trips per payment code, stray spellings folded in."""
    return quality.revenue_by_payment_type(read_trip_fares(spark, tables_dir))


def total_mismatch_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month, trips whose total is not the sum of its parts."""
    return quality.total_mismatch_by_month(read_trip_fares(spark, tables_dir))


def driver_id_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Driver ids written in several ways, with what each spelling earned."""
    return quality.driver_id_variants(read_trip_fares(spark, tables_dir))


def sink_totals_tsv(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Date totals written as headerless ``yyyy-MM-dd<TAB>revenue`` text, read back."""
    out = _out(spark, output_path, "date_totals")
    write_totals_tsv(revenue.revenue_by_date(read_trip_fares(spark, tables_dir)), "pickup_date", out)
    return read_date_totals_tsv(spark, out)


def sink_sharded_sorted(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Driver totals in at most eight key-sorted shard files, read back."""
    out = _out(spark, output_path, "driver_totals")
    by_driver = revenue.revenue_by_driver(read_trip_fares(spark, tables_dir)).where(
        F.col("hack_license").isNotNull()
    )
    write_totals_tsv(by_driver, "hack_license", out, SHARDS)
    return read_totals_tsv(spark, out, written_here=True).select("hack_license", "revenue")


# Raw fare lines ------------------------------------------------------------


def parse_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every non-header fare line split into eleven typed fields."""
    return cleaning.parse_trips(read_fare_lines(spark, tables_dir))


def drop_header_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fare lines without schema header lines, as stored."""
    return cleaning.drop_header_rows(read_fare_lines(spark, tables_dir).select("line_id", "line"))


def drop_malformed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Countable trips only, typed."""
    return cleaning.drop_malformed_rows(read_fare_lines(spark, tables_dir))


def line_quality_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered file, line counts by outcome."""
    return cleaning.line_quality_by_file(read_fare_lines(spark, tables_dir))


def arrival_lag_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered file, how late its trips arrive."""
    return quality.arrival_lag_by_file(read_fare_lines(spark, tables_dir))


def load_trip_table(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Write the typed trip table from the raw fare lines and return it."""
    return jobs.load_trip_table(read_fare_lines(spark, tables_dir), _out(spark, output_path, "trip_table"))


def quarantine_bad_lines(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Write every discarded fare line with its reason and return them."""
    return jobs.quarantine_bad_lines(read_fare_lines(spark, tables_dir), _out(spark, output_path, "line_quarantine"))


def dev_subset_lines(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """The first thousand lines of the first delivered file, written as text."""
    return jobs.dev_subset_lines(read_fare_lines(spark, tables_dir), _out(spark, output_path, "dev_subset"))


# Saved total lines ---------------------------------------------------------


def filter_valid_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved totals that ranking can use."""
    return totals.filter_valid_totals(read_total_lines(spark, tables_dir))


def last_total_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each driver's most recently written saved total."""
    parsed = totals.parse_total_lines(read_total_lines(spark, tables_dir).select("line_id", "line"))
    return totals.last_total_per_key(parsed, "hack_license", "line_id")


def stale_driver_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drivers whose saved total is missing, damaged or no longer what their trips add up to."""
    return totals.stale_totals(read_total_lines(spark, tables_dir), revenue.revenue_by_driver(read_trip_fares(spark, tables_dir)))


def top_k_per_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best saved driver totals within each totals file."""
    lines = read_total_lines(spark, tables_dir).select("line_id", "file_name", "line")
    kept = totals.valid_totals(totals.parse_total_lines(lines))
    return ranking.top_k_per_group(kept, ["file_name"], "hack_license", TOP_K)


def quarantine_bad_totals(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Write every saved total line that ranking skips, with its reason."""
    return jobs.quarantine_bad_totals(read_total_lines(spark, tables_dir), _out(spark, output_path, "totals_quarantine"))
