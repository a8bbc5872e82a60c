"""Results do not depend on the session time zone."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from farebox.operators import cleaning, revenue
from farebox.plans import queries as q
from farebox.streaming.fare_stream import event_time


@pytest.fixture()
def new_york(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


def test_daily_revenue_same_in_any_zone(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.01")
    utc = sorted(q.revenue_by_date(spark, tables).collect())
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert sorted(q.revenue_by_date(spark, tables).collect()) == utc
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_daylight_saving_gap_is_kept(new_york):
    # A made-up trip at 02:30 on the night clocks jump from 02:00 to 03:00.
    lines = new_york.createDataFrame([(1, "M,H,V,2013-03-10 02:30:00,CSH,1,0,0,0,0,5")], "line_id bigint, line string")
    trip = cleaning.drop_malformed_rows(lines).first()
    assert trip.pickup_datetime == dt.datetime(2013, 3, 10, 2, 30)
    day = revenue.revenue_by_date(cleaning.drop_malformed_rows(lines)).first()
    assert day.pickup_date == dt.date(2013, 3, 10)


def test_event_time_reads_wall_clock_as_utc(new_york):
    df = new_york.createDataFrame([(dt.datetime(2013, 3, 10, 2, 30),)], "t timestamp_ntz")
    row = df.select(F.unix_seconds(event_time("t")).alias("s")).first()
    assert row.s == int(dt.datetime(2013, 3, 10, 2, 30, tzinfo=dt.timezone.utc).timestamp())
