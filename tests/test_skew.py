"""A key holding a third of all rows crosses the shuffle as partial results.

A separate Spark process writes its event log to a scratch folder; the
shuffle records written by each query's tasks are read back from it.
"""

import glob
import json
import os
import subprocess
import sys
import textwrap

SCRIPT = textwrap.dedent(
    """
    import sys
    from pyspark.sql import SparkSession, functions as F
    from farebox.operators import ranking, revenue

    events, which = sys.argv[1], sys.argv[2]
    spark = (
        SparkSession.builder.master("local[4]")
        .config("spark.ui.enabled", "false")
        .config("spark.eventLog.enabled", "true")
        .config("spark.eventLog.dir", events)
        .config("spark.eventLog.compress", "false")
        .config("spark.sql.shuffle.partitions", "4")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("OFF")
    # Made-up trips: one driver holds a third of them, 200 others share the rest.
    ids = spark.range(0, 60000, numPartitions=8)
    trips = ids.select(
        F.when(F.col("id") % 3 == 0, F.lit("HOT")).otherwise(F.concat(F.lit("D"), (F.col("id") % 200).cast("string"))).alias("hack_license"),
        F.lit("M1").alias("medallion"),
        F.make_timestamp_ntz(F.lit(2013), F.lit(1), (F.col("id") % 28 + 1).cast("int"), F.lit(10), F.lit(0), F.lit(0)).alias("pickup_datetime"),
        (F.col("id") % 50 + 1).cast("decimal(18,2)").alias("total_amount"),
    )
    if which == "aggregate":
        revenue.revenue_by_driver(trips).write.format("noop").mode("overwrite").save()
    else:
        ranked = ranking.top_k_per_group(trips.withColumn("revenue", F.col("total_amount").cast("double")), ["hack_license"], "medallion", 3)
        ranked.write.format("noop").mode("overwrite").save()
    spark.stop()
    """
)


def shuffle_records_written(spark_events_dir):
    total = 0
    paths = [p for p in glob.glob(os.path.join(spark_events_dir, "**", "*"), recursive=True) if os.path.isfile(p)]
    assert paths, "no event log written"
    for path in paths:
        if os.path.basename(path).startswith("appstatus"):
            continue
        with open(path, encoding="utf-8") as handle:
            for line in handle:
                event = json.loads(line)
                if event.get("Event") == "SparkListenerTaskEnd":
                    metrics = event.get("Task Metrics") or {}
                    total += (metrics.get("Shuffle Write Metrics") or {}).get("Shuffle Records Written", 0)
    return total


def run(which, run_dir):
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    events = os.path.join(run_dir, f"events-{which}")
    os.makedirs(events)
    env = {**os.environ, "PYTHONPATH": repo + os.pathsep + os.environ.get("PYTHONPATH", "")}
    done = subprocess.run(
        [sys.executable, "-c", SCRIPT, events, which], capture_output=True, text=True, env=env, timeout=600, cwd=repo
    )
    assert done.returncode == 0, done.stderr[-2000:]
    return shuffle_records_written(events)


def test_hot_driver_is_summed_before_the_shuffle(run_dir):
    # 8 map tasks x 201 drivers at most, against 60,000 trips.
    written = run("aggregate", run_dir)
    assert 0 < written <= 8 * 201


def test_hot_group_is_cut_to_k_before_the_shuffle(run_dir):
    # At most 3 rows per group per map task cross the shuffle.
    written = run("ranking", run_dir)
    assert 0 < written <= 8 * 201 * 3
