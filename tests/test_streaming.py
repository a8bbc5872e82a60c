"""Streaming jobs: arrival in waves, restarts and exactly-once results."""

import os

import pytest
from pyspark.sql import functions as F

from farebox import streaming
from farebox.operators import cleaning, ranking, revenue
from tests.fare_files import line_rows

LINE_SCHEMA = "line_id bigint, file_name string, line_no bigint, arrived_at timestamp_ntz, line string"


def _arrivals(spark, run_dir):
    """One Parquet file per delivered file, written by Spark in arrival order."""
    rows = [(i, f, n, None, line) for i, f, n, line in line_rows()]
    df = spark.createDataFrame(rows, LINE_SCHEMA).withColumn("arrived_at", F.to_timestamp_ntz(F.lit("2014-01-01")))
    staged = []
    for name in ("trips_1.csv", "trips_2.csv", "trips_3.csv"):
        path = os.path.join(run_dir, "staged", name)
        df.where(F.col("file_name") == name).coalesce(1).write.parquet(path)
        staged.append(path)
    return df, staged


def _deliver(staged, landing, index):
    # Each staged Spark output folder becomes one file in the landing folder.
    os.makedirs(landing, exist_ok=True)
    part = [p for p in os.listdir(staged) if p.startswith("part-")][0]
    target = os.path.join(landing, os.path.basename(staged) + ".parquet")
    os.rename(os.path.join(staged, part), target)
    os.utime(target, (1_000_000 + index, 1_000_000 + index))


def _run_in_two_waves(spark, run_dir, start):
    df, staged = _arrivals(spark, run_dir)
    landing = os.path.join(run_dir, "landing")
    _deliver(staged[0], landing, 0)
    start(landing).awaitTermination()
    for i, path in enumerate(staged[1:], start=1):
        _deliver(path, landing, i)
    start(landing).awaitTermination()
    # A restart with nothing new must not change anything.
    start(landing).awaitTermination()
    return df


def test_trip_table_exactly_once(spark, run_dir):
    table, cp = os.path.join(run_dir, "trips"), os.path.join(run_dir, "cp")
    lines = _run_in_two_waves(spark, run_dir, lambda landing: streaming.start_trip_table(spark, landing, table, cp, 1))
    got = streaming.read_trip_table(spark, table)
    ids = [r.line_id for r in got.collect()]
    assert len(ids) == len(set(ids)) == 11
    expected = cleaning.drop_malformed_rows(lines, keep=("line_id", "file_name"))
    assert sorted(got.collect()) == sorted(expected.collect())
    rejected = streaming.read_quarantine(spark, table)
    assert rejected.count() == len(line_rows()) - 11
    expected_bad = cleaning.quarantine_lines(lines)
    assert sorted(rejected.collect()) == sorted(expected_bad.collect())


@pytest.mark.parametrize("by", ["date", "driver"])
def test_running_totals_equal_batch(spark, run_dir, by):
    out, cp = os.path.join(run_dir, "out"), os.path.join(run_dir, "cp")
    lines = _run_in_two_waves(
        spark, run_dir, lambda landing: streaming.start_revenue_totals(spark, landing, by, out, cp, 1)
    )
    trips = cleaning.drop_malformed_rows(lines)
    batch = revenue.revenue_by_date(trips) if by == "date" else revenue.revenue_by_driver(trips)
    assert sorted(streaming.read_current_totals(spark, out, by).collect()) == sorted(batch.collect())


def test_leaderboard_equals_batch_ranking(spark, run_dir):
    out, cp = os.path.join(run_dir, "out"), os.path.join(run_dir, "cp")
    lines = _run_in_two_waves(spark, run_dir, lambda landing: streaming.start_top_drivers(spark, landing, out, cp))
    by_driver = revenue.revenue_by_driver(cleaning.drop_malformed_rows(lines)).where(F.col("hack_license") != "")
    batch = ranking.top_k_totals(by_driver, "hack_license", 5).collect()
    assert streaming.read_leaderboard(spark, out).collect() == batch


def test_watermark_finalizes_each_date_once(spark, run_dir):
    out, cp = os.path.join(run_dir, "out"), os.path.join(run_dir, "cp")
    _run_in_two_waves(
        spark,
        run_dir,
        lambda landing: streaming.start_watermarked_daily_revenue(spark, landing, out, cp, delay="1 day", max_files_per_trigger=1),
    )
    got = streaming.read_final_daily_revenue(spark, out).collect()
    dates = [str(r.pickup_date) for r in got]
    assert len(dates) == len(set(dates))
    # January dates are final once March trips arrive; the last dates are
    # still open because nothing later has arrived.
    assert {"2013-01-01": 60.0, "2013-01-02": 85.1}.items() <= {str(r.pickup_date): r.revenue for r in got}.items()
    assert "2013-12-31" not in dates


def test_totals_from_delivered_csv_files(spark, run_dir):
    from tests.fare_files import DATE_TOTALS, DRIVER_TOTALS, FILES, write_files

    staged = write_files(os.path.join(run_dir, "staged"), bom=True, crlf=True)
    landing = os.path.join(run_dir, "landing")
    os.makedirs(landing)
    results = {}
    for by in ("date", "driver"):
        out, cp = os.path.join(run_dir, f"out_{by}"), os.path.join(run_dir, f"cp_{by}")
        results[by] = (out, cp)
    names = sorted(FILES)
    for wave in (names[:1], names[1:]):
        for i, name in enumerate(wave):
            target = os.path.join(landing, name)
            os.rename(os.path.join(staged, name), target)
            os.utime(target, (1_000_000 + names.index(name), 1_000_000 + names.index(name)))
        for by, (out, cp) in results.items():
            streaming.start_revenue_totals(spark, landing, by, out, cp, 1, source_format="text").awaitTermination()
    by_date = {str(r.pickup_date): r.revenue for r in streaming.read_current_totals(spark, results["date"][0], "date").collect()}
    by_driver = {r.hack_license: r.revenue for r in streaming.read_current_totals(spark, results["driver"][0], "driver").collect()}
    assert by_date == DATE_TOTALS
    assert by_driver == DRIVER_TOTALS


def test_session_defaults_run_a_stateful_stream(spark, run_dir):
    # build_session reuses the running session and applies the job defaults,
    # including the RocksDB state store.
    from farebox.session import build_session
    from tests.fare_files import DRIVER_TOTALS, write_files

    session = build_session()
    landing = write_files(os.path.join(run_dir, "landing"))
    out, cp = os.path.join(run_dir, "out"), os.path.join(run_dir, "cp")
    streaming.start_revenue_totals(session, landing, "driver", out, cp, source_format="text").awaitTermination()
    got = {r.hack_license: r.revenue for r in streaming.read_current_totals(session, out, "driver").collect()}
    assert got == DRIVER_TOTALS


def test_late_trip_after_finalized_date_is_dropped(spark, run_dir):
    # Made-up deliveries: January, then March (moves the watermark past
    # January), then a late January trip.
    base = "M1,H1,V1,{},CSH,1,0,0,0,0,{}"
    waves = [
        [base.format("2013-01-05 10:00:00", "10"), base.format("2013-01-06 10:00:00", "20")],
        [base.format("2013-03-01 10:00:00", "5")],
        [base.format("2013-01-05 11:00:00", "1000")],
    ]
    landing = os.path.join(run_dir, "landing")
    out, cp = os.path.join(run_dir, "out"), os.path.join(run_dir, "cp")
    line_id = 0
    for i, wave in enumerate(waves):
        rows = []
        for n, text in enumerate(wave, start=1):
            rows.append((line_id, f"wave{i}.csv", n, None, text))
            line_id += 1
        staged = os.path.join(run_dir, f"staged{i}")
        spark.createDataFrame(rows, LINE_SCHEMA).coalesce(1).write.parquet(staged)
        _deliver(staged, landing, i)
        streaming.start_watermarked_daily_revenue(spark, landing, out, cp, delay="1 day").awaitTermination()
    got = {str(r.pickup_date): r.revenue for r in streaming.read_final_daily_revenue(spark, out).collect()}
    assert got == {"2013-01-05": 10.0, "2013-01-06": 20.0}


def test_snapshots_bound_the_fold(spark, run_dir):
    from tests.fare_files import DRIVER_TOTALS, FILES, write_files

    staged = write_files(os.path.join(run_dir, "staged"))
    landing = os.path.join(run_dir, "landing")
    os.makedirs(landing)
    out, cp, snaps = (os.path.join(run_dir, n) for n in ("out", "cp", "snapshots"))
    for i, name in enumerate(sorted(FILES)):
        os.rename(os.path.join(staged, name), os.path.join(landing, name))
        os.utime(os.path.join(landing, name), (1_000_000 + i, 1_000_000 + i))
        streaming.start_revenue_totals(spark, landing, "driver", out, cp, source_format="text").awaitTermination()
        if i == 1:
            upto = streaming.snapshot_totals(spark, out, "driver", snaps)
            assert upto >= 1
    plain = streaming.read_current_totals(spark, out, "driver")
    snapped = streaming.read_current_totals(spark, out, "driver", snapshot_path=snaps)
    assert sorted(plain.collect()) == sorted(snapped.collect())
    assert {r.hack_license: r.revenue for r in snapped.collect()} == DRIVER_TOTALS
    # Change sets up to the snapshot are pruned from the read.
    plan = snapped._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan


def _state_split(spark, run_dir, start):
    """Into how many partitions a stream splits its state when the session asks for 40."""
    from tests.fare_files import write_files

    landing, cp = write_files(os.path.join(run_dir, "landing")), os.path.join(run_dir, "cp")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        start(landing, os.path.join(run_dir, "out"), cp).awaitTermination()
        assert spark.conf.get("spark.sql.shuffle.partitions") == "40"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    return len([name for name in os.listdir(os.path.join(cp, "state", "0")) if name.isdigit()])


@pytest.mark.parametrize("by, count", [("date", 4), ("driver", 16)])
def test_small_totals_have_few_state_partitions(spark, run_dir, by, count):
    assert _state_split(spark, run_dir, lambda landing, out, cp: streaming.start_revenue_totals(spark, landing, by, out, cp, source_format="text")) == count


def test_leaderboard_has_few_state_partitions(spark, run_dir):
    assert _state_split(spark, run_dir, lambda landing, out, cp: streaming.start_top_drivers(spark, landing, out, cp, source_format="text")) == 16


def test_final_days_have_few_state_partitions(spark, run_dir):
    assert _state_split(spark, run_dir, lambda landing, out, cp: streaming.start_watermarked_daily_revenue(spark, landing, out, cp, source_format="text")) == 4


def test_known_trips_are_kept_on_disk(spark, run_dir):
    _, staged = _arrivals(spark, run_dir)
    landing, cp = os.path.join(run_dir, "landing"), os.path.join(run_dir, "cp")
    _deliver(staged[0], landing, 0)
    streaming.start_unique_trips(spark, landing, os.path.join(run_dir, "out"), cp).awaitTermination()
    with open(os.path.join(cp, "offsets", "0")) as file:
        assert "RocksDBStateStoreProvider" in file.read()
