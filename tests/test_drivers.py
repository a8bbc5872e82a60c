"""Misread ids, groups that share vehicles, earnings deciles and released ids, on made-up rows against plain readings."""

import random
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from farebox.operators import components, drivers, ranking, release
from farebox.schema import FARE_COLUMNS, TRIP_SCHEMA

SCHEMA = "medallion string, hack_license string, pickup_datetime timestamp_ntz, total_amount decimal(18,2)"
NOON = datetime(2013, 1, 1, 12)


def _trips(spark, rows):
    return spark.createDataFrame([(m, h, NOON, Decimal(a)) for m, h, a in rows], SCHEMA)


def _one_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_pairs_one_character_apart_match_brute_force(spark):
    rng = random.Random(3)
    ids = {"".join(rng.choice("ab\U0001f600é ") for _ in range(rng.randrange(1, 7))) for _ in range(300)} | {"x" * 2000, "x" * 2001, "x" * 1000 + "y" + "x" * 999}
    found = [tuple(sorted(r)) for r in drivers.one_character_apart(spark.createDataFrame([(i,) for i in ids], "id string")).collect()]
    assert len(found) == len(set(found))
    assert set(found) == {(a, b) for a in ids for b in ids if a < b and _one_apart(a, b)}


def test_misread_id_is_the_one_with_fewer_trips(spark):
    rows = [("v", "AB1", "5"), ("v", "AB7", "2"), ("v", "AB7", "3"), ("v", "AB", "1"), ("v", "", "9"), ("v", None, "9"), ("v", "ab7", "9")]
    found = sorted(tuple(r) for r in drivers.misread_driver_ids(_trips(spark, rows)).collect())
    assert found == [("AB", "AB1", 1, 1, 1.0, 5.0), ("AB7", "AB", 2, 1, 5.0, 1.0), ("AB7", "AB1", 2, 1, 5.0, 5.0)]


def test_components_of_long_chains_and_self_links(spark):
    rng = random.Random(5)
    names = list(range(1000))
    rng.shuffle(names)
    chains = [names[:700], names[700:990]]
    links = [pair for chain in chains for pair in zip(chain, chain[1:])] + [(5000, 5000)]
    found = {r.node: r.root for r in components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{n: min(chain) for chain in chains for n in chain}, 5000: 5000}


def test_groups_need_regular_shared_use(spark, run_dir):
    # Driver x links cars 2 and 3; the single trip of y in car 9 joins nothing; "9" is also a driver id.
    rows = [("car3", "x", "1")] * 2 + [("car2", "x", "2")] * 2 + [("car9", "y", "5"), ("car5", "y", "7"), ("car5", "y", "7"), ("car5", "car9", "1"), ("", "x", "9"), ("", "x", "9")]
    found = sorted(tuple(r) for r in drivers.shared_vehicle_groups(_trips(spark, rows), f"{run_dir}/members", 2).collect())
    assert found == [("car2", 1, 2, 4, 6.0), ("car5", 1, 1, 2, 14.0)]
    members = {tuple(r) for r in spark.read.parquet(f"{run_dir}/members").select("group_id", "kind", "id").collect()}
    assert members == {("car2", "vehicle", "car2"), ("car2", "vehicle", "car3"), ("car2", "driver", "x"), ("car5", "vehicle", "car5"), ("car5", "driver", "y")}


def test_positions_over_many_ranges(spark):
    rows = spark.range(5000).select(F.expr("id % 70").alias("amount"), F.col("id").cast("string").alias("name"))
    placed = ranking.with_positions(rows, "amount", "name").collect()
    expected = sorted((k % 70, str(k)) for k in range(5000))
    assert [(r.amount, r.name) for r in sorted(placed, key=lambda r: r.position)] == expected
    assert {r.position for r in placed} == set(range(1, 5001)) and {r.rows for r in placed} == {5000}


def test_deciles_of_few_drivers_and_no_revenue(spark):
    found = sorted(tuple(r) for r in drivers.driver_earnings_deciles(_trips(spark, [("v", "b", "5"), ("v", "a", "5"), ("v", "c", "-10")])).collect())
    assert found == [(4, 1, -10.0, -10.0, -10.0, None), (7, 1, 5.0, 5.0, 5.0, None), (10, 1, 5.0, 5.0, 5.0, None)]
    assert drivers.driver_earnings_deciles(_trips(spark, [("v", "", "5")])).count() == 0


def test_released_ids_depend_on_the_secret(spark):
    # Made-up ids and secrets.
    old = [("M1", "H1"), ("M1", "h1"), ("M2", "H1"), ("H1", "H1 "), ("M2", None), ("", "")]
    rest = ["V", NOON, "CSH", *[Decimal(1)] * 6]
    trips = spark.createDataFrame([(m, h, *rest) for m, h in old], TRIP_SCHEMA)
    one, again, other, free = (release.share_safe_trips(trips, s) for s in (b"a secret of the test", b"a secret of the test", b"another one of the test", None))
    assert one.columns == list(FARE_COLUMNS) and "secret" not in one._jdf.queryExecution().toString()
    rows = one.collect()
    assert rows == again.collect()
    for column in (0, 1):
        new = dict(zip([o[column] for o in old], [r[column] for r in rows]))
        assert len(set(new.values())) == len(new) and all(new[x] == x for x in new if not x)
        taken = {x for o in old for x in o if x} | {r[column] for df in (other, free) for r in df.collect() if r[column]}
        assert not taken & set(new.values()) - {None, ""}
    assert [r[2:] for r in rows] == [tuple(rest)] * len(old)
    with pytest.raises(ValueError):
        release.share_safe_trips(trips, b"short")
