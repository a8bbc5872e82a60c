"""Stored summaries per date, lasting revenue changes and the clustered trip table."""

import os
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from farebox.operators import patterns, summaries
from farebox.operators.revenue import counted_trips
from farebox.plans import queries
from farebox.sources import clustered_trips
from farebox.sources.tables import read_trip_fares

SCHEMA = "hack_license string, pickup_datetime timestamp_ntz, fare_amount decimal(18,2), total_amount decimal(18,2)"


def _day(n):
    return datetime(2013, 1, 1, 10) + timedelta(days=n)


def test_estimates_are_within_five_percent(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.1")
    found = queries.distinct_drivers_any_period(spark, tables).collect()
    by_day = counted_trips(read_trip_fares(spark, tables)).where("hack_license is not null").select(F.to_date("pickup_datetime").alias("d"), "hack_license").distinct().toPandas()
    known = by_day.groupby("d")["hack_license"].agg(set).to_dict()
    assert {r.period_end for r in found} == set(known)
    for r in found:
        exact = len(set().union(*(known.get(r.period_start + timedelta(days=k), set()) for k in range(28))))
        assert (r.period_end - r.period_start).days == 27 and abs(r.drivers - exact) <= 0.05 * exact


def test_new_dates_are_appended_to_the_summaries(spark, run_dir):
    first = [("a", _day(0)), ("b", _day(0)), ("", _day(1)), (None, _day(2))]
    later = [("a", _day(0)), ("c", _day(0)), ("a", _day(4))]
    for rows in (first, later):
        trips = spark.createDataFrame([(h, t, Decimal(1), Decimal(1)) for h, t in rows], SCHEMA)
        summaries.driver_sketches(trips).write.mode("append").parquet(f"{run_dir}/drivers")
        summaries.fare_counts(trips).write.mode("append").parquet(f"{run_dir}/fares")
    asked = [(date(2013, 1, 1), date(2013, 1, 1)), (date(2013, 1, 1), date(2013, 1, 5)), (date(2013, 1, 3), date(2013, 1, 3)), (date(2014, 1, 1), date(2014, 1, 2))]
    periods = spark.createDataFrame([*asked, asked[0]], "period_start date, period_end date")
    found = {tuple(r)[:2]: r.drivers for r in summaries.distinct_drivers(spark.read.parquet(f"{run_dir}/drivers"), periods).collect()}
    assert found == dict(zip(asked, (3.0, 4.0, 0.0, 0.0)))
    assert [tuple(r) for r in summaries.fare_quantiles_by_month(spark.read.parquet(f"{run_dir}/fares")).collect()] == [(date(2013, 1, 1), 7, *[Decimal(1)] * 3)]


@pytest.mark.parametrize("fares, expected", [([3, 1, 2, 2], (2, 3, 3)), ([5], (5, 5, 5)), ([-4, 0], (-4, 0, 0)), (range(1, 201), (100, 180, 198))])
def test_quantiles_are_fares_that_occur(spark, fares, expected):
    trips = spark.createDataFrame([("a", _day(0), Decimal(f), Decimal(1)) for f in fares], SCHEMA)
    row = summaries.fare_quantiles_by_month(summaries.fare_counts(trips)).first()
    assert tuple(row)[2:] == expected and row.trips == len(fares)


def test_a_fare_rise_is_a_shift_and_a_single_odd_day_is_not(spark):
    def found(revenue):
        trips = spark.createDataFrame([("a", _day(n), None, Decimal(r)) for n, r in enumerate(revenue) if r], SCHEMA)
        return [(r.shift_date, r.revenue_before, r.revenue_after, round(r.change, 6)) for r in patterns.revenue_level_shifts(trips).collect()]

    assert found([100] * 60 + [120] * 60) == [(_day(60).date(), 100.0, 120.0, 0.2)]
    assert found([100] * 60 + [250] + [100] * 60) == []
    # Dates without trips count as revenue 0; nothing is judged without 28 dates on both sides.
    assert [r[0] for r in found([100] * 30 + [0] * 29 + [1])] == [_day(30).date()]
    assert found([100] * 27 + [200] * 28) == []


def test_lookups_read_few_files_of_the_clustered_table(spark, data_dir, run_dir):
    trips = read_trip_fares(spark, os.path.join(data_dir, "sf0.1"))
    clustered_trips.write_clustered_trips(trips, f"{run_dir}/table")
    table = clustered_trips.read_clustered_trips(spark, f"{run_dir}/table")
    files = len(table.inputFiles())
    assert 40 <= files <= 80 and table.exceptAll(trips).isEmpty() and trips.exceptAll(table).isEmpty()
    for driver in [r.hack_license for r in trips.where("hack_license is not null").groupBy("hack_license").count().where("count < 8000").limit(12).collect()] + ["nobody"]:
        found = clustered_trips.trips_of_driver(spark, f"{run_dir}/table", driver)
        assert len(found.inputFiles()) <= files / 2 and found.count() == trips.where(F.col("hack_license") == driver).count()
    for day in (date(2013, 1, 1), date(2013, 6, 19), date(2013, 12, 31), date(2020, 1, 1)):
        monday = day - timedelta(days=day.weekday())
        found = clustered_trips.trips_of_week(spark, f"{run_dir}/table", day)
        in_week = F.to_date("pickup_datetime").between(monday, monday + timedelta(days=6))
        assert len(found.inputFiles()) <= files / 2 and found.count() == trips.where(in_week).count()


def test_clustered_table_of_no_rows_and_of_nulls(spark, run_dir):
    from farebox.schema import TRIP_SCHEMA

    for name, rows in (("none", []), ("nulls", [(None,) * 11] * 3)):
        clustered_trips.write_clustered_trips(spark.createDataFrame(rows, TRIP_SCHEMA), f"{run_dir}/{name}")
        assert clustered_trips.read_clustered_trips(spark, f"{run_dir}/{name}").count() == len(rows)
        assert clustered_trips.trips_of_driver(spark, f"{run_dir}/{name}", "a").count() == 0
