"""Patterns behind the totals, against hand-computed results on made-up trips."""

from datetime import date, datetime
from decimal import Decimal

from farebox.operators import patterns
from farebox.sources.text_files import read_lines

SCHEMA = "medallion string, hack_license string, pickup_datetime timestamp_ntz, total_amount decimal(18,2)"


def _trips(spark, rows):
    return spark.createDataFrame([(m, h, datetime.fromisoformat(t) if t else None, Decimal(a)) for m, h, t, a in rows], SCHEMA)


def test_implausible_driver_counts_a_repeated_report_once(spark):
    rows = [("v1", "d", "2013-01-01 08:00:00", "5"), ("v1", "d", "2013-01-01 08:00:00", "5"), ("v2", "d", "2013-01-01 09:00:00", "1")]
    assert patterns.implausible_drivers(_trips(spark, rows), 2, 2).count() == 0
    found = patterns.implausible_drivers(_trips(spark, [*rows, ("v3", "d", "2013-01-01 10:00:00", "2")]), 9, 2).collect()
    assert [tuple(r) for r in found] == [("d", 1, 3, 3, 13.0)]


def test_implausible_days_are_counted_once_with_missing_vehicles_and_ids(spark):
    at = "2013-01-0{} 08:00:00".format
    rows = [(v, "d", at(day), "1") for day in (1, 2) for v in (None, "", "v1", "v1")] + [("v1", "d", at(3), "-2"), ("v1", "", at(1), "5"), ("v1", None, at(1), "5"), ("v1", "d", None, "5")]
    found = patterns.implausible_drivers(_trips(spark, rows)).collect()
    assert [tuple(r) for r in found] == [("d", 2, 3, 3, 6.0)]
    assert patterns.implausible_drivers(_trips(spark, rows), 3, 3).count() == 0
    assert patterns.implausible_drivers(_trips(spark, [])).count() == 0


def test_shift_ends_only_after_more_than_the_gap(spark):
    rows = [("v1", "d", "2013-01-01 20:00:00", "5"), ("v2", "d", "2013-01-02 02:00:00", "6"), ("v2", "d", "2013-01-02 08:00:01", "7")]
    found = sorted(tuple(r) for r in patterns.driver_shifts(_trips(spark, rows)).collect())
    at = datetime.fromisoformat
    assert found == [
        ("d", at("2013-01-01 20:00:00"), at("2013-01-02 02:00:00"), 2, 2, 11.0),
        ("d", at("2013-01-02 08:00:01"), at("2013-01-02 08:00:01"), 1, 1, 7.0),
    ]


def test_missing_date_is_unusual(spark):
    rows = [("v", "d", f"2013-01-{d:02} 10:00:00", "10") for d in range(1, 23) if d != 8]
    assert [tuple(r) for r in patterns.unusual_revenue_dates(_trips(spark, rows)).collect()] == [(date(2013, 1, 8), 0, 0.0, 10.0)]


def test_lone_cr_stays_inside_its_line(spark, run_dir):
    with open(f"{run_dir}/lines.csv", "wb") as file:
        file.write(b"a\rb\r\n\r\nc\n")
    assert sorted(r.value for r in read_lines(spark, run_dir).collect()) == ["", "a\rb", "c"]


LINES = "line_id bigint, file_name string, arrived_at timestamp_ntz, line string"


def _line(trip, pickup, total):
    return f"{trip},h,V,{pickup},CSH,1,0,0,0,0,{total}"


def _deliveries(spark):
    """Made-up deliveries: b.csv repeats two trips of a.csv, c.csv one of them; z.csv arrived with a.csv."""
    at = datetime.fromisoformat
    first, second, day = "2013-01-01 10:00:00", "2013-01-02 10:00:00", at("2013-02-01 00:00:00")
    lines = [
        ("a.csv", day, _line("v1", first, 5)), ("a.csv", day, _line("v1", first, 6)), ("a.csv", day, _line("v2", first, 7)), ("a.csv", day, _line("v3", second, 1)),
        ("b.csv", at("2013-03-01 00:00:00"), _line("v1", first, 5)), ("b.csv", at("2013-03-01 00:00:00"), _line("v2", first, "7.50")),
        ("c.csv", at("2013-03-01 09:00:00"), _line("v1", first, -2)), ("c.csv", at("2013-03-01 09:00:00"), _line("v4", second, "abc")),
        ("z.csv", day, _line("v3", second, 1)),
    ]
    return spark.createDataFrame([(n, *row) for n, row in enumerate(lines)], LINES)


def test_resent_files_are_paired_by_shared_trips(spark):
    found = sorted(tuple(r) for r in patterns.resent_file_pairs(_deliveries(spark)).collect())
    assert found == [("a.csv", "b.csv", 3, 2, 2, 12.5), ("a.csv", "c.csv", 3, 1, 1, -2.0), ("a.csv", "z.csv", 3, 1, 1, 1.0), ("b.csv", "c.csv", 2, 1, 1, -2.0)]


def test_restatements_add_up_per_arrival_date(spark):
    found = sorted(tuple(r) for r in patterns.revenue_restatements(_deliveries(spark)).collect())
    first, second, february, march = date(2013, 1, 1), date(2013, 1, 2), date(2013, 2, 1), date(2013, 3, 1)
    assert found == [(first, february, 3, 18.0, 18.0), (first, march, 3, 10.5, 28.5), (second, february, 2, 2.0, 2.0)]


def test_repeated_reports_keep_the_last_total(spark):
    at = datetime.fromisoformat
    found = sorted(tuple(r) for r in patterns.repeated_trip_reports(_deliveries(spark)).collect())
    assert found == [
        ("v1", "h", at("2013-01-01 10:00:00"), 4, 3, 14.0, -2.0), ("v2", "h", at("2013-01-01 10:00:00"), 2, 2, 14.5, 7.5), ("v3", "h", at("2013-01-02 10:00:00"), 2, 2, 2.0, 1.0)
    ]


def test_repeated_reports_with_missing_files_and_repeated_line_ids(spark):
    pickup = "2013-01-01 10:00:00"
    # Made-up lines: one without a file name, one without an id, and two totals under one id.
    lines = [(1, None, None, _line("v1", pickup, 5)), (None, "a.csv", None, _line("v1", pickup, 9)), (7, "a.csv", None, _line("v1", pickup, 3)), (7, "a.csv", None, _line("v1", pickup, 2)), (8, "a.csv", None, _line("", pickup, 1))]
    found = [tuple(r) for r in patterns.repeated_trip_reports(spark.createDataFrame(lines, LINES)).collect()]
    assert found == [("v1", "h", datetime.fromisoformat(pickup), 4, 2, 19.0, 3.0)]
    assert patterns.repeated_trip_reports(spark.createDataFrame([], LINES)).count() == 0
