"""Batch jobs over delivered files: totals files, shards, ranking, tables."""

import glob
import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from farebox.plans import jobs
from farebox.sources.totals_tsv import read_totals_tsv, write_totals_tsv
from tests.fare_files import DATE_TOTALS, DRIVER_TOTALS, FILES, line_rows, write_files


def shard_lines(folder):
    shards = {}
    for path in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(path, encoding="utf-8") as handle:
            shards[path] = handle.read().splitlines()
    return shards


def test_daily_revenue_job_writes_sorted_shards(spark, run_dir):
    fares = write_files(f"{run_dir}/in")
    out = f"{run_dir}/daily"
    got = {str(r.pickup_date): r.revenue for r in jobs.daily_revenue_job(spark, [fares], out, num_files=3).collect()}
    assert got == DATE_TOTALS
    shards = shard_lines(out)
    assert 1 <= len(shards) <= 3
    keys = [line.split("\t")[0] for lines in shards.values() for line in lines]
    assert sorted(keys) == sorted(DATE_TOTALS)
    for lines in shards.values():
        assert lines == sorted(lines)


def test_driver_revenue_job_round_trips_doubles(spark, run_dir):
    fares = write_files(f"{run_dir}/in", bom=True, crlf=True)
    got = {r.hack_license: r.revenue for r in jobs.driver_revenue_job(spark, [fares], f"{run_dir}/drivers").collect()}
    assert got == DRIVER_TOTALS


def test_jobs_refuse_an_existing_output(spark, run_dir):
    fares = write_files(f"{run_dir}/in")
    jobs.daily_revenue_job(spark, [fares], f"{run_dir}/daily")
    with pytest.raises(AnalysisException):
        jobs.daily_revenue_job(spark, [fares], f"{run_dir}/daily")


def test_top_drivers_job_equals_top_of_driver_totals(spark, run_dir):
    fares = write_files(f"{run_dir}/in")
    got = jobs.top_drivers_job(spark, [fares], f"{run_dir}/totals", f"{run_dir}/top").collect()
    assert [(r.hack_license, r.rank) for r in got] == [("H5", 5), ("H4", 4), ("H3", 3), ("H2", 2), ("H1", 1)]
    with open(glob.glob(f"{run_dir}/top/part-*")[0], encoding="utf-8") as handle:
        assert [line.split("\t")[0] for line in handle.read().splitlines()] == ["H5", "H4", "H3", "H2", "H1"]
    wider = jobs.top_drivers_from_totals_job(spark, [f"{run_dir}/totals"], f"{run_dir}/top10", k=10)
    assert wider.count() == 7


def test_saved_totals_latest_file_wins(spark, run_dir):
    first = f"{run_dir}/saved/run_a"
    second = f"{run_dir}/saved/run_b"
    os.makedirs(first)
    os.makedirs(second)
    with open(f"{first}/r-00000", "w") as handle:
        handle.write("A\t10.0\nB\t7.0\nC\tNaN\n")
    with open(f"{second}/r-00000", "w") as handle:
        handle.write("A\t3.0\n")
    os.utime(f"{first}/r-00000", (1_000_000, 1_000_000))
    os.utime(f"{second}/r-00000", (2_000_000, 2_000_000))
    got = jobs.top_drivers_from_totals_job(spark, [f"{run_dir}/saved"], f"{run_dir}/top").collect()
    assert [(r.hack_license, r.revenue, r.rank) for r in got] == [("A", 3.0, 2), ("B", 7.0, 1)]


def test_sharded_writer_puts_each_key_in_one_file(spark, run_dir):
    rows = [(f"id{i:03d}", float(i)) for i in range(200)]
    df = spark.createDataFrame(rows, "hack_license string, revenue double")
    write_totals_tsv(df, "hack_license", f"{run_dir}/out", num_files=8)
    shards = shard_lines(f"{run_dir}/out")
    assert len(shards) <= 8
    seen = [line.split("\t")[0] for lines in shards.values() for line in lines]
    assert sorted(seen) == [r[0] for r in rows]
    for lines in shards.values():
        assert lines == sorted(lines)
    back = read_totals_tsv(spark, f"{run_dir}/out").select("hack_license", "revenue").collect()
    assert sorted(back) == sorted(df.collect())


def test_large_and_odd_doubles_round_trip(spark, run_dir):
    values = [28816268.270000007, 11246.390000000009, -0.0, 1e-7, float("inf"), 0.1 + 0.2]
    df = spark.createDataFrame([(f"k{i}", v) for i, v in enumerate(values)], "hack_license string, revenue double")
    write_totals_tsv(df, "hack_license", f"{run_dir}/out")
    back = {r.hack_license: r.revenue for r in read_totals_tsv(spark, f"{run_dir}/out").collect()}
    assert back == {f"k{i}": v for i, v in enumerate(values)}


def test_load_trip_table_and_quarantine_cover_all_lines(spark, run_dir):
    lines = spark.createDataFrame(line_rows(), "line_id bigint, file_name string, line_no bigint, line string")
    trips = jobs.load_trip_table(lines, f"{run_dir}/trips")
    bad = jobs.quarantine_bad_lines(lines, f"{run_dir}/quarantine")
    trip_ids = {r.line_id for r in trips.collect()}
    bad_ids = {r.line_id for r in bad.collect()}
    assert trip_ids.isdisjoint(bad_ids)
    assert trip_ids | bad_ids == {r[0] for r in line_rows()}
    assert trips.columns[:2] == ["line_id", "file_name"]


def test_dev_subset_is_first_lines_of_first_file(spark, run_dir):
    files = {"b.csv": [f"b{i}" for i in range(5)], "a.csv": [f"a{i}" for i in range(5)] + ["", "x\r"]}
    lines = spark.createDataFrame(line_rows(files), "line_id bigint, file_name string, line_no bigint, line string")
    got = jobs.dev_subset_lines(lines, f"{run_dir}/sample", n=6).orderBy("line_no").collect()
    assert [r.line for r in got] == ["a0", "a1", "a2", "a3", "a4", ""]
    with open(glob.glob(f"{run_dir}/sample/part-*")[0], encoding="utf-8", newline="") as handle:
        assert handle.read() == "a0\na1\na2\na3\na4\n\n"


def test_trips_from_files_ignore_file_order(spark, run_dir):
    fares = write_files(f"{run_dir}/in")
    one = jobs.trips_from_files(spark, [fares]).agg(F.sum("total_amount")).first()[0]
    parts = [os.path.join(fares, name) for name in FILES]
    two = jobs.trips_from_files(spark, list(reversed(parts))).agg(F.sum("total_amount")).first()[0]
    assert one == two


def test_saved_totals_round_trip_where_finite(spark, data_dir, run_dir):
    # Saved totals files rebuilt from the table, read, written again, read again.
    lines = spark.read.parquet(os.path.join(data_dir, "sf0.01", "total_lines.parquet")).orderBy("line_id").collect()
    folder = os.path.join(run_dir, "saved")
    os.makedirs(folder)
    with open(os.path.join(folder, "r-00000"), "w", encoding="utf-8", newline="") as handle:
        handle.write("".join(r.line + "\n" for r in lines))
    first = read_totals_tsv(spark, folder).select("hack_license", "revenue")
    write_totals_tsv(first, "hack_license", os.path.join(run_dir, "again"), num_files=4)
    second = read_totals_tsv(spark, os.path.join(run_dir, "again")).select("hack_license", "revenue")
    finite = "revenue is not null and not isnan(revenue) and abs(revenue) != double('inf')"
    assert sorted(first.where(finite).collect()) == sorted(second.where(finite).collect())
    assert first.count() == len(lines)


def test_compressed_deliveries_give_the_same_totals(spark, run_dir):
    import gzip

    plain = write_files(f"{run_dir}/plain")
    packed = f"{run_dir}/packed"
    os.makedirs(packed)
    for name in FILES:
        with open(os.path.join(plain, name), "rb") as src, gzip.open(os.path.join(packed, name + ".gz"), "wb") as dst:
            dst.write(src.read())
    got = {str(r.pickup_date): r.revenue for r in jobs.daily_revenue_job(spark, [packed], f"{run_dir}/daily").collect()}
    assert got == DATE_TOTALS


def test_saved_totals_same_time_later_path_wins(spark, run_dir):
    for run, value in (("run_a", "10.0"), ("run_b", "4.0")):
        os.makedirs(f"{run_dir}/saved/{run}")
        with open(f"{run_dir}/saved/{run}/r-00000", "w") as handle:
            handle.write(f"A\t{value}\n")
        os.utime(f"{run_dir}/saved/{run}/r-00000", (1_000_000, 1_000_000))
    got = jobs.top_drivers_from_totals_job(spark, [f"{run_dir}/saved"], f"{run_dir}/top").collect()
    assert [(r.hack_license, r.revenue) for r in got] == [("A", 4.0)]


def test_ids_with_tabs_and_returns_survive_saved_totals(spark, run_dir):
    os.makedirs(f"{run_dir}/fares")
    ids = ["AB\tC", "D\rE", "F"]  # made up: real ids are hex digits
    with open(f"{run_dir}/fares/a.csv", "w", newline="") as handle:
        for n, driver in enumerate(ids, 1):
            handle.write(f"v,{driver},CMT,2013-01-01 10:00:00,CSH,1,0,0,0,0,{n}0\n")
    saved = jobs.driver_revenue_job(spark, f"{run_dir}/fares", f"{run_dir}/drivers").collect()
    assert sorted(tuple(r) for r in saved) == [("AB\tC", 10.0), ("D\rE", 20.0), ("F", 30.0)]
    top = jobs.top_drivers_job(spark, f"{run_dir}/fares", f"{run_dir}/again", f"{run_dir}/top").collect()
    assert [r.hack_license for r in top] == ids


def test_id_with_a_newline_is_refused(spark, run_dir):
    df = spark.createDataFrame([("a\nb", 1.0)], "hack_license string, revenue double")
    with pytest.raises(Exception, match="newline"):
        write_totals_tsv(df, "hack_license", f"{run_dir}/out")


def test_last_line_of_a_file_wins_for_a_repeated_id(spark, run_dir):
    os.makedirs(f"{run_dir}/saved")
    with open(f"{run_dir}/saved/r-00000", "w") as handle:
        handle.write("A\t10.0\nB\t7.0\nA\t3.0\n")
    got = jobs.rank_saved_totals(spark, f"{run_dir}/saved").collect()
    assert [(r.hack_license, r.revenue) for r in got] == [("A", 3.0), ("B", 7.0)]
