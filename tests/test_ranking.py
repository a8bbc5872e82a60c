"""Top-k rankings: order, ties, fewer rows than k, groups, special doubles."""

import pytest

from farebox.operators import ranking, totals

SCHEMA = "hack_license string, revenue double"


def test_top_k_listed_smallest_first_with_id_tiebreak(spark):
    rows = [("e", 5.0), ("a", 9.0), ("c", 7.0), ("b", 7.0), ("d", 1.0), ("f", 7.0), ("g", 0.0)]
    got = ranking.top_k_totals(spark.createDataFrame(rows, SCHEMA), "hack_license", 5).collect()
    assert [(r.hack_license, r.rank) for r in got] == [("e", 5), ("f", 4), ("c", 3), ("b", 2), ("a", 1)]


def test_ties_never_widen(spark):
    rows = [(f"id{i}", 1.0) for i in range(10)]
    got = ranking.top_k_totals(spark.createDataFrame(rows, SCHEMA), "hack_license", 3).collect()
    assert [r.hack_license for r in got] == ["id2", "id1", "id0"]


def test_fewer_rows_than_k(spark):
    got = ranking.top_k_totals(spark.createDataFrame([("a", 1.0), ("b", 2.0)], SCHEMA), "hack_license", 5)
    assert [r.rank for r in got.collect()] == [2, 1]
    assert ranking.top_k_totals(spark.createDataFrame([], SCHEMA), "hack_license", 5).count() == 0


def test_k_must_be_positive(spark):
    with pytest.raises(ValueError):
        ranking.top_k_totals(spark.createDataFrame([], SCHEMA), "hack_license", 0)


def test_infinities_rank_at_the_ends(spark):
    rows = [("a", float("inf")), ("b", float("-inf")), ("c", 3.0)]
    got = ranking.top_k_totals(spark.createDataFrame(rows, SCHEMA), "hack_license", 5).collect()
    assert [r.hack_license for r in got] == ["b", "c", "a"]


def test_top_k_per_group(spark):
    rows = [("f1", "a", 1.0), ("f1", "b", 3.0), ("f1", "c", 3.0), ("f2", "a", 5.0), ("f3", "z", -1.0)]
    df = spark.createDataFrame(rows, "file_name string, hack_license string, revenue double")
    got = ranking.top_k_per_group(df, ["file_name"], "hack_license", 2).collect()
    assert sorted((r.file_name, r.rank, r.hack_license) for r in got) == [
        ("f1", 1, "b"),
        ("f1", 2, "c"),
        ("f2", 1, "a"),
        ("f3", 1, "z"),
    ]


def test_hot_group_is_cut_before_the_shuffle(spark):
    # One group holding most rows: the plan keeps k rows per task per group
    # before the exchange.
    rows = [("hot", f"id{i}", float(i)) for i in range(500)] + [("cold", "x", 1.0)]
    df = spark.createDataFrame(rows, "g string, hack_license string, revenue double").repartition(4)
    ranked = ranking.top_k_per_group(df, ["g"], "hack_license", 3)
    plan = ranked._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan
    got = sorted((r.g, r.rank, r.hack_license) for r in ranked.collect())
    assert got == [("cold", 1, "x"), ("hot", 1, "id499"), ("hot", 2, "id498"), ("hot", 3, "id497")]


# Made-up saved totals: damaged lines of every kind.
TOTAL_LINES = [
    "A\t10.0",
    "B\t1.23456789E7",
    "C\tNaN",
    "\t999.0",
    "D\t-4.5\textra",
    "E\tabc",
    "F",
    "G\tInfinity",
]


@pytest.fixture()
def total_lines(spark):
    rows = [(i, "r-00000", i + 1, line) for i, line in enumerate(TOTAL_LINES)]
    return spark.createDataFrame(rows, "line_id bigint, file_name string, line_no bigint, line string")


def test_parse_saved_totals(total_lines):
    parsed = {r.hack_license: r.revenue for r in totals.parse_total_lines(total_lines).collect()}
    assert len(parsed) == 8
    assert parsed["E"] is None and parsed["F"] is None
    assert parsed["B"] == 12345678.9


def test_filter_then_rank_saved_totals(total_lines):
    kept = totals.filter_valid_totals(total_lines)
    assert sorted(r.hack_license for r in kept.collect()) == ["A", "B", "D", "G"]
    ranked = ranking.top_k_totals(kept, "hack_license", 5).collect()
    assert [r.hack_license for r in ranked] == ["D", "A", "B", "G"]


def test_quarantine_reasons(total_lines):
    reasons = {r.line: r.reason for r in totals.quarantine_totals(total_lines).collect()}
    assert reasons == {"C\tNaN": "nan_revenue", "\t999.0": "empty_id", "E\tabc": "bad_revenue", "F": "missing_revenue"}


def test_last_total_is_assigned_not_added(spark):
    rows = [("A", 10.0, 1), ("A", 3.0, 2), ("B", 7.0, 1), ("C", 1.0, 1), ("C", None, 5)]
    df = spark.createDataFrame(rows, "hack_license string, revenue double, seq long")
    got = {r.hack_license: r.revenue for r in totals.last_total_per_key(df, order="seq").collect()}
    assert got == {"A": 3.0, "B": 7.0, "C": None}


def test_rankings_match_brute_force_on_random_rows(spark):
    import random

    rng = random.Random(5)
    values = [0.0, 1.0, 1.0, 2.5, -3.0, float("inf"), float("-inf"), 7.25]
    rows = [
        (f"g{rng.randrange(6)}", f"id{rng.randrange(40):02d}", rng.choice(values) + rng.choice([0.0, 0.0, 0.5]))
        for _ in range(600)
    ]
    df = spark.createDataFrame(rows, "g string, hack_license string, revenue double").repartition(5)

    def order(row):
        return (-row[2], row[1])

    for k in (1, 3, 7):
        got = sorted((r.g, r.rank, r.hack_license, r.revenue) for r in ranking.top_k_per_group(df, ["g"], "hack_license", k).collect())
        want = []
        for group in sorted({r[0] for r in rows}):
            best = sorted((r for r in rows if r[0] == group), key=order)[:k]
            want += [(group, i + 1, r[1], r[2]) for i, r in enumerate(best)]
        assert got == sorted(want)
        overall = [(r.hack_license, r.revenue, r.rank) for r in ranking.top_k_totals(df, "hack_license", k).collect()]
        best = sorted(rows, key=order)[:k]
        assert overall == [(r[1], r[2], i + 1) for i, r in reversed(list(enumerate(best)))]
