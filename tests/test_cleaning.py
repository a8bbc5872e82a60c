"""Line cleaning: headers, malformed lines, typed fields and the audit trail."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from farebox.operators import cleaning
from farebox.sources.text_files import scan_trip_lines
from tests.fare_files import FILES, line_rows, write_files

LINE_SCHEMA = "line_id bigint, file_name string, line_no bigint, line string"


@pytest.fixture()
def lines(spark):
    return spark.createDataFrame(line_rows(), LINE_SCHEMA)


def test_scan_reads_every_line_of_every_file(spark, run_dir):
    folder = write_files(f"{run_dir}/in")
    rows = scan_trip_lines(spark, [folder]).collect()
    assert len(rows) == 23
    assert {r.file_name for r in rows} == set(FILES)


def test_scan_drops_bom_and_crlf_terminators(spark, run_dir):
    plain = scan_trip_lines(spark, [write_files(f"{run_dir}/plain")]).collect()
    dirty = scan_trip_lines(spark, [write_files(f"{run_dir}/dirty", bom=True, crlf=True)]).collect()
    assert sorted(plain) == sorted(dirty)


def test_headers_and_malformed_lines(spark, lines):
    assert cleaning.parse_trips(lines).count() == 21
    trips = cleaning.drop_malformed_rows(lines)
    assert trips.count() == 11
    assert trips.agg(F.sum("total_amount")).first()[0] == Decimal("332.60")


def test_header_rule_is_exact(spark):
    rows = [
        (1, "medallion,a,b"),
        (2, "\ufeffmedallion,a"),
        (3, "MEDALLION,a"),
        (4, " medallion,a"),
        (5, "medallion"),
        (6, ""),
    ]
    df = spark.createDataFrame(rows, "line_id bigint, line string")
    kept = {r.line_id for r in cleaning.drop_header_rows(df).collect()}
    assert kept == {3, 4, 6}


def test_typed_fields_keep_awkward_values(spark, lines):
    trips = {r.line_id: r for r in cleaning.drop_malformed_rows(lines).collect()}
    by_total = {(r.medallion, r.total_amount): r for r in trips.values()}
    gap = by_total[("M4", Decimal("35.00"))]
    assert gap.pickup_datetime == dt.datetime(2013, 3, 10, 2, 30)
    assert by_total[("M6", Decimal("25.00"))].tip_amount is None
    assert by_total[("M7", Decimal("7.50"))].hack_license == "H7"
    assert by_total[("M8", Decimal("100.00"))].hack_license == ""


def test_amounts_round_half_away_from_zero(spark):
    base = "M,H,V,2013-01-01 10:00:00,CSH,1,0,0,0,0,"
    totals = ["14.765", "-14.765", "+1.2e1", " 3 ", "0.005", "１２", "$1", "1e400", "-Infinity"]
    df = spark.createDataFrame([(i, base + t) for i, t in enumerate(totals)], "line_id bigint, line string")
    got = {r.line_id: r.total_amount for r in cleaning.parse_trips(df).collect()}
    assert got == {
        0: Decimal("14.77"),
        1: Decimal("-14.77"),
        2: Decimal("12.00"),
        3: Decimal("3.00"),
        4: Decimal("0.01"),
        5: None,
        6: None,
        7: None,
        8: None,
    }


def test_pickup_must_be_exact_and_real(spark):
    base = "M,H,V,{},CSH,1,0,0,0,0,1"
    times = ["2013-02-28 23:59:59", "2013-02-30 10:00:00", "2013-1-5 01:02:03", "2013", "2013-01-01 24:00:00"]
    df = spark.createDataFrame([(i, base.format(t)) for i, t in enumerate(times)], "line_id bigint, line string")
    got = {r.line_id: r.pickup_datetime for r in cleaning.parse_trips(df).collect()}
    assert got == {0: dt.datetime(2013, 2, 28, 23, 59, 59), 1: None, 2: None, 3: None, 4: None}


def test_quarantine_and_trips_cover_every_line_once(spark, lines):
    kept = {r.line_id for r in cleaning.drop_malformed_rows(lines).collect()}
    rejected = cleaning.quarantine_lines(lines).collect()
    ids = [r.line_id for r in rejected]
    assert len(ids) == len(set(ids))
    assert kept.isdisjoint(ids)
    assert kept | set(ids) == {r[0] for r in line_rows()}
    reasons = {r.line: r.reason for r in rejected}
    assert reasons[""] == "blank"
    assert reasons["M9,H9,V1,2013-01-01 10:00:00,cash"] == "short"
    assert reasons["M9,H9,V1,2013-02-30 10:00:00,cash,1,0,0,0,0,1"] == "bad_pickup"
    assert reasons["M9,H9,V1,2013-01-01 10:00:00,cash,1,0,0,0,0,NaN"] == "bad_total"
    assert reasons["medallion, hack_license, vendor_id"] == "header"


def test_line_quality_counts_add_up(spark, lines):
    rows = {r.file_name: r for r in cleaning.line_quality_by_file(lines).collect()}
    for r in rows.values():
        assert r.lines == r.header + r.blank + r.short + r.bad_pickup + r.bad_total + r.valid
    assert rows["trips_3.csv"].valid == 0
    assert rows["trips_3.csv"].blank == 1
    assert rows["trips_1.csv"].header == 1
    assert rows["trips_2.csv"].valid == 6


def test_only_bad_lines_give_no_rows(spark):
    rows = [(i, "trips_3.csv", i + 1, line) for i, line in enumerate(FILES["trips_3.csv"])]
    df = spark.createDataFrame(rows, LINE_SCHEMA)
    assert cleaning.drop_malformed_rows(df).count() == 0


def test_scan_takes_several_paths_and_patterns(spark, run_dir):
    folder = write_files(f"{run_dir}/in")
    by_pattern = scan_trip_lines(spark, [f"{folder}/trips_*.csv"]).count()
    by_files = scan_trip_lines(spark, [f"{folder}/trips_1.csv", f"{folder}/trips_2.csv", f"{folder}/trips_3.csv"]).count()
    one = scan_trip_lines(spark, f"{folder}/trips_1.csv").select("file_name").distinct().collect()
    assert by_pattern == by_files == 23
    assert [r.file_name for r in one] == ["trips_1.csv"]


def test_a_header_word_before_a_carriage_return_is_a_header(spark):
    lines = ["medallion\r", "\ufeffmedallion\r", "medallion", "medallion\r\r", "medallion \r", "MEDALLION\r", "\r", ""]
    df = spark.createDataFrame(list(enumerate(lines)), "line_id bigint, line string")
    kept = {r.line_id: r.line for r in cleaning.drop_header_rows(df).collect()}
    assert kept == {k: lines[k] for k in range(3, 8)}
    assert set(kept) == {r.line_id for r in cleaning.parse_trips(df).collect()}
