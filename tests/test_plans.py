"""Physical plans: pushdown, pruning, partial aggregation, bounded top-k, no Python."""

import os

import pytest

from farebox.plans import queries as q


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture()
def tables(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_revenue_scan_is_pruned_and_filtered(spark, tables):
    plan = plan_of(q.revenue_by_driver(spark, tables))
    assert "PushedFilters: [IsNotNull(pickup_datetime), IsNotNull(total_amount)]" in plan
    assert "ReadSchema: struct<hack_license:string,pickup_datetime:timestamp_ntz,total_amount:decimal(18,2)>" in plan


def test_revenue_aggregates_before_one_shuffle(spark, tables):
    df = q.revenue_by_driver(spark, tables)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "partial_sum" in text
    assert text.count("Exchange") == 1


def test_implausible_drivers_move_their_trips_once(spark, tables):
    plan = plan_of(q.implausible_drivers(spark, tables))
    # The trips by driver and date, then partial results by driver.
    assert plan.count("Exchange") == 2 and plan.count("Sort ") == 1
    assert "partial_sum" in plan[: plan.rindex("Exchange")]


def test_only_lines_of_repeated_trips_are_shuffled_whole(spark, tables):
    plan = plan_of(q.repeated_trip_reports(spark, tables))
    assert "LeftSemi" in plan
    assert "Exchange hashpartitioning" not in plan[plan.index("LeftSemi") :]


def test_overall_top_k_takes_k_per_task(spark, tables):
    assert "TakeOrderedAndProject" in plan_of(q.top_drivers(spark, tables))


def test_grouped_top_k_limits_before_shuffle(spark, tables):
    plan = plan_of(q.top_drivers_per_date(spark, tables))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_no_python_in_any_plan(spark, tables):
    for query in (q.parse_trips, q.drop_malformed_rows, q.line_quality_by_file, q.top_k_per_group, q.revenue_reconciliation):
        plan = plan_of(query(spark, tables))
        assert "Python" not in plan and "ArrowEval" not in plan


def test_line_parse_runs_once_per_line(spark, tables):
    plan = plan_of(q.drop_malformed_rows(spark, tables))
    assert plan.count("split(") == 1


def test_revenue_jobs_parse_only_the_fields_they_use(spark, run_dir):
    from farebox.operators import revenue
    from farebox.plans import jobs
    from tests.fare_files import write_files

    fares = write_files(os.path.join(run_dir, "in"))
    plan = plan_of(revenue.revenue_by_date(jobs.trips_from_files(spark, [fares])))
    for unused in ("fare_amount", "surcharge", "mta_tax", "tip_amount", "tolls_amount"):
        assert unused not in plan
    assert "total_amount" in plan


def test_quarantine_parses_only_what_the_reason_needs(spark, tables):
    plan = plan_of(q.line_quality_by_file(spark, tables))
    assert "fare_amount" not in plan and "tip_amount" not in plan


def test_daily_job_shuffles_partial_sums_then_totals(spark, run_dir):
    from farebox.operators import revenue
    from farebox.plans import jobs
    from tests.fare_files import write_files

    fares = write_files(os.path.join(run_dir, "in"))
    totals = revenue.revenue_by_date(jobs.trips_from_files(spark, [fares]))
    plan = plan_of(totals.repartition(8, "pickup_date").sortWithinPartitions("pickup_date"))
    lines = plan.splitlines()
    exchanges = [i for i, line in enumerate(lines) if "Exchange" in line]
    partial = next(i for i, line in enumerate(lines) if "partial_sum" in line)
    # One shuffle of partial sums, then one of totals into the shards; Spark
    # drops the second when the first already hash-partitions by date into
    # the same number of partitions.
    assert 1 <= len(exchanges) <= 2
    # The raw lines reach only the partial aggregate, which sits below every shuffle.
    assert partial > max(exchanges)
