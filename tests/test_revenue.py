"""Revenue totals against brute-force sums of small made-up trips."""

import datetime as dt
from collections import defaultdict
from decimal import Decimal

import pytest

from farebox.operators import cleaning, revenue
from tests.fare_files import DATE_TOTALS, DRIVER_TOTALS, line_rows

TRIP_SCHEMA = (
    "medallion string, hack_license string, vendor_id string, pickup_datetime timestamp_ntz, "
    "payment_type string, fare_amount decimal(18,2), surcharge decimal(18,2), mta_tax decimal(18,2), "
    "tip_amount decimal(18,2), tolls_amount decimal(18,2), total_amount decimal(18,2)"
)

# Made-up typed trips with the awkward cases: null and empty ids, ids that
# differ only in case or spaces, repeats, refunds, zero, midnight edges.
T = dt.datetime
D = Decimal
TRIPS = [
    ("M1", "ab", "V1", T(2013, 1, 1, 0, 0, 0), "CSH", None, None, None, None, None, D("10.00")),
    ("M1", "AB", "V1", T(2013, 1, 1, 23, 59, 59), "CRD", None, None, None, None, None, D("5.25")),
    ("M2", "ab ", "V1", T(2013, 1, 2, 0, 0, 0), "CRD", None, None, None, None, None, D("1.10")),
    ("M2", "", "V2", T(2013, 1, 2, 8, 0, 0), "CSH", None, None, None, None, None, D("7.00")),
    ("M2", None, "V2", T(2013, 1, 2, 9, 0, 0), "CSH", None, None, None, None, None, D("3.00")),
    ("M3", "ab", "V2", T(2013, 1, 2, 9, 0, 0), "CSH", None, None, None, None, None, D("-2.50")),
    ("M3", "ab", "V2", T(2013, 1, 2, 9, 0, 0), "CSH", None, None, None, None, None, D("-2.50")),
    ("M3", "cd", "V2", T(2013, 1, 3, 9, 0, 0), "CSH", None, None, None, None, None, D("0.00")),
    ("M3", "cd", "V2", None, "CSH", None, None, None, None, None, D("99.00")),
    ("M4", "cd", "V2", T(2013, 1, 3, 9, 0, 0), "CSH", None, None, None, None, None, None),
    ("", "ef", "V1", T(2013, 1, 4, 9, 0, 0), "CSH", None, None, None, None, None, D("0.10")),
    ("", "ef", "V1", T(2013, 1, 4, 9, 0, 0), "CSH", None, None, None, None, None, D("0.20")),
]


@pytest.fixture()
def trips(spark):
    return spark.createDataFrame(TRIPS, TRIP_SCHEMA)


def brute(key):
    sums = defaultdict(Decimal)
    for row in TRIPS:
        if row[3] is None or row[10] is None:
            continue
        sums[key(row)] += row[10]
    return {k: float(v) for k, v in sums.items()}


def as_dict(df, n_keys=1):
    return {tuple(r[:n_keys]) if n_keys > 1 else r[0]: r[n_keys] for r in df.collect()}


def test_revenue_by_date(trips):
    assert as_dict(revenue.revenue_by_date(trips)) == brute(lambda r: r[3].date())


def test_revenue_by_driver_keeps_null_empty_and_case(trips):
    got = as_dict(revenue.revenue_by_driver(trips))
    assert got == brute(lambda r: r[1])
    assert {None, "", "ab", "AB", "ab "} <= set(got)


def test_revenue_by_vehicle(trips):
    assert as_dict(revenue.revenue_by_vehicle(trips)) == brute(lambda r: r[0])


def test_revenue_by_pairs(trips):
    assert as_dict(revenue.revenue_by_date_and_driver(trips), 2) == brute(lambda r: (r[3].date(), r[1]))
    assert as_dict(revenue.revenue_by_driver_and_vehicle(trips), 2) == brute(lambda r: (r[1], r[0]))


def test_projections_keep_every_counted_trip(trips):
    assert revenue.project_date_amount(trips).count() == 10
    ids = [r.hack_license for r in revenue.project_driver_amount(trips).collect()]
    assert ids.count(None) == 1 and ids.count("") == 1


def test_reconciliation_law(trips):
    row = revenue.revenue_reconciliation(trips).first()
    total = sum(brute(lambda r: "all").values())
    assert row.trips == 10
    assert row.revenue == row.date_revenue == row.driver_revenue == pytest.approx(total, abs=0)
    assert row.dates == 4
    assert row.drivers == len(brute(lambda r: r[1]))


def test_sums_are_exact_cents(spark):
    rows = [("M", "H", "V", T(2013, 1, 1), "CSH", None, None, None, None, None, D("0.10"))] * 10
    df = spark.createDataFrame(rows, TRIP_SCHEMA)
    assert revenue.revenue_by_driver(df).first().revenue == 1.0


def test_result_does_not_depend_on_partitioning(trips):
    one = sorted(revenue.revenue_by_date(trips.coalesce(1)).collect())
    many = sorted(revenue.revenue_by_date(trips.repartition(7)).collect())
    assert one == many


def test_line_totals_match_fixture(spark):
    lines = spark.createDataFrame(line_rows(), "line_id bigint, file_name string, line_no bigint, line string")
    trips = cleaning.drop_malformed_rows(lines)
    by_date = {str(k): v for k, v in as_dict(revenue.revenue_by_date(trips)).items()}
    assert by_date == DATE_TOTALS
    assert as_dict(revenue.revenue_by_driver(trips)) == DRIVER_TOTALS
