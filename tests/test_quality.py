"""Data-quality views on small made-up rows with hand-computed answers."""

import datetime as dt
from decimal import Decimal as D

from farebox.operators import quality
from tests.test_revenue import TRIP_SCHEMA

T = dt.datetime


def trip(license_, pickup, total, payment="CRD", parts=(None,) * 5):
    return ("M1", license_, "V1", pickup, payment, *parts, total)


def test_payment_codes_fold_stray_spellings(spark):
    rows = [
        trip("a", T(2013, 1, 1), D("10.00"), "CRD"),
        trip("a", T(2013, 1, 1), D("1.00"), "Crd"),
        trip("a", T(2013, 1, 1), D("2.00"), " CRD "),
        trip("a", T(2013, 1, 1), D("3.00"), "\uff23\uff32\uff24"),
        trip("a", T(2013, 1, 1), D("4.00"), "cash"),
        trip("a", T(2013, 1, 1), D("5.00"), "CSH"),
        trip("a", T(2013, 1, 1), D("6.00"), None),
    ]
    df = spark.createDataFrame(rows, TRIP_SCHEMA)
    got = {r.payment_type: (r.trips, r.revenue) for r in quality.revenue_by_payment_type(df).collect()}
    assert got == {"CRD": (4, 16.0), "CSH": (2, 9.0), None: (1, 6.0)}


def test_driver_id_variants(spark):
    # Made-up ids: one driver written four ways, another written once.
    rows = [
        trip("AB12", T(2013, 1, 1), D("10.00")),
        trip("AB12", T(2013, 1, 2), D("5.00")),
        trip("ab12", T(2013, 1, 1), D("1.00")),
        trip(" AB12", T(2013, 1, 1), D("2.00")),
        trip("AB12\u200b", T(2013, 1, 1), D("3.00")),
        trip("CD34", T(2013, 1, 1), D("7.00")),
        trip("", T(2013, 1, 1), D("7.00")),
        trip(None, T(2013, 1, 1), D("7.00")),
    ]
    df = spark.createDataFrame(rows, TRIP_SCHEMA)
    got = {r.hack_license: (r.driver_key, r.trips, r.revenue, r.spellings) for r in quality.driver_id_variants(df).collect()}
    assert got == {
        "AB12": ("AB12", 2, 15.0, 4),
        "ab12": ("AB12", 1, 1.0, 4),
        " AB12": ("AB12", 1, 2.0, 4),
        "AB12\u200b": ("AB12", 1, 3.0, 4),
    }


def test_total_mismatch_by_month(spark):
    parts_ok = (D("8.00"), D("0.50"), D("0.50"), D("1.00"), D("0.00"))
    rows = [
        trip("a", T(2013, 1, 5), D("10.00"), parts=parts_ok),
        trip("a", T(2013, 1, 6), D("12.00"), parts=parts_ok),
        trip("a", T(2013, 1, 7), D("9.00"), parts=(D("8.00"), None, D("0.50"), D("1.00"), D("0.00"))),
        trip("a", T(2013, 2, 1), D("-10.00"), parts=tuple(-p for p in parts_ok)),
    ]
    df = spark.createDataFrame(rows, TRIP_SCHEMA)
    got = {str(r.pickup_month): (r.compared, r.mismatched, r.difference) for r in quality.total_mismatch_by_month(df).collect()}
    assert got == {"2013-01-01": (2, 1, 2.0), "2013-02-01": (1, 0, 0.0)}


def test_arrival_lag_by_file(spark):
    rows = [
        (1, "jan.csv", 1, T(2013, 2, 2, 8), "M,H,V,2013-01-31 10:00:00,CRD,1,0,0,0,0,5"),
        (2, "jan.csv", 2, T(2013, 2, 2, 8), "M,H,V,2012-12-30 10:00:00,CRD,1,0,0,0,0,5"),
        (3, "jan.csv", 3, T(2013, 2, 2, 8), "medallion,hack_license"),
        (4, "feb.csv", 1, T(2013, 3, 1, 8), "M,H,V,2013-02-28 23:59:59,CRD,1,0,0,0,0,5"),
    ]
    lines = spark.createDataFrame(rows, "line_id bigint, file_name string, line_no bigint, arrived_at timestamp_ntz, line string")
    got = {r.file_name: (r.trips, r.max_lag_days, r.late_trips) for r in quality.arrival_lag_by_file(lines).collect()}
    assert got == {"jan.csv": (2, 34, 1), "feb.csv": (1, 1, 0)}
