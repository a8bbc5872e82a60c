"""Jobs survive lost tasks and crashed micro-batches without losing or repeating lines."""

import glob
import json
import os
import subprocess
import sys
import textwrap

from pyspark.sql import functions as F

from farebox import streaming
from tests.fare_files import line_rows

RETRY_SCRIPT = textwrap.dedent(
    """
    import json, sys
    from pyspark import TaskContext
    from pyspark.sql import SparkSession, functions as F, types as T
    from farebox.plans import jobs
    from tests.fare_files import line_rows

    out = sys.argv[1]
    spark = SparkSession.builder.master("local[4,3]").config("spark.ui.enabled", "false").getOrCreate()
    spark.sparkContext.setLogLevel("OFF")

    @F.udf(T.BooleanType())
    def first_attempt_fails(_):
        # Simulates a lost executor: the first attempt of every task dies.
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("simulated task loss")
        return True

    lines = spark.createDataFrame(line_rows(), "line_id bigint, file_name string, line_no bigint, line string")
    flaky = lines.repartition(3).where(first_attempt_fails(F.col("line_id")))
    table = jobs.load_trip_table(flaky, out)
    print(json.dumps(sorted(r.line_id for r in table.collect())))
    """
)


def test_write_survives_task_loss(spark, run_dir):
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    out = os.path.join(run_dir, "trips")
    env = {**os.environ, "PYTHONPATH": repo + os.pathsep + os.environ.get("PYTHONPATH", "")}
    done = subprocess.run(
        [sys.executable, "-c", RETRY_SCRIPT, out], capture_output=True, text=True, env=env, timeout=600, cwd=repo
    )
    assert done.returncode == 0, done.stderr[-2000:]
    got = json.loads(done.stdout.strip().splitlines()[-1])
    lines = spark.createDataFrame(line_rows(), "line_id bigint, file_name string, line_no bigint, line string")
    from farebox.operators import cleaning

    expected = sorted(r.line_id for r in cleaning.drop_malformed_rows(lines).collect())
    assert got == expected


def test_crashed_micro_batch_is_replayed_once(spark, run_dir):
    rows = [(i, f, n, None, line) for i, f, n, line in line_rows()]
    df = spark.createDataFrame(rows, "line_id bigint, file_name string, line_no bigint, arrived_at timestamp_ntz, line string")
    landing = os.path.join(run_dir, "landing")
    df.withColumn("arrived_at", F.to_timestamp_ntz(F.lit("2014-01-01"))).coalesce(1).write.parquet(landing)
    table, cp = os.path.join(run_dir, "trips"), os.path.join(run_dir, "cp")
    streaming.start_trip_table(spark, landing, table, cp).awaitTermination()
    # A crash after the batch was written but before it was committed: the
    # commit record is lost, so the restarted query runs the batch again.
    for name in ("0", ".0.crc"):
        os.remove(os.path.join(cp, "commits", name))
    streaming.start_trip_table(spark, landing, table, cp).awaitTermination()
    ids = [r.line_id for r in streaming.read_trip_table(spark, table).collect()]
    assert len(ids) == len(set(ids)) == 11


def test_replayed_totals_batch_adds_nothing(spark, run_dir):
    from tests.fare_files import DRIVER_TOTALS, write_files

    landing = write_files(os.path.join(run_dir, "landing"))
    out, cp = os.path.join(run_dir, "out"), os.path.join(run_dir, "cp")
    streaming.start_revenue_totals(spark, landing, "driver", out, cp, source_format="text").awaitTermination()
    # Lose the commit record of the only micro-batch: the restart runs it again.
    for name in ("0", ".0.crc"):
        os.remove(os.path.join(cp, "commits", name))
    streaming.start_revenue_totals(spark, landing, "driver", out, cp, source_format="text").awaitTermination()
    attempts = glob.glob(os.path.join(out, "batch_id=0", "attempt=*"))
    assert len(attempts) == 2
    got = {r.hack_license: r.revenue for r in streaming.read_current_totals(spark, out, "driver").collect()}
    assert got == DRIVER_TOTALS


def test_unique_trips_survive_a_lost_commit_and_a_half_written_attempt(spark, run_dir):
    landing, table, cp = (os.path.join(run_dir, n) for n in ("landing", "trips", "cp"))
    schema = "line_id bigint, file_name string, line_no bigint, arrived_at string, line string"

    def deliver(name, lines):
        # Made-up trips; (id, arrival, vehicle, total).
        rows = [(i, name, i, at, f"{v},H,V,2013-01-01 10:00:00,CSH,1,0,0,0,0,{total}") for i, at, v, total in lines]
        spark.createDataFrame(rows, schema).withColumn("arrived_at", F.col("arrived_at").cast("timestamp_ntz")).repartition(3).write.mode("append").parquet(landing)
        streaming.start_unique_trips(spark, landing, table, cp).awaitTermination()

    deliver("a", [(3, "2013-02-01", "v1", 30), (2, "2013-02-01", "v1", 20), (9, "2013-01-31", "v1", 90), (4, "2013-02-01", "v2", 40)])
    for name in ("0", ".0.crc"):
        os.remove(os.path.join(cp, "commits", name))
    # A crash while an attempt was written leaves rows that are not listed as done.
    spark.read.parquet(glob.glob(f"{table}/trips/batch_id=0/attempt=*")[0]).write.parquet(f"{table}/trips/batch_id=0/attempt=run-0")
    deliver("b", [(12, "2014-01-01", "v1", 1), (13, "2014-01-01", "v3", 2), (14, "2014-01-01", "v3", 3)])
    found = sorted((r.line_id, r.medallion, float(r.total_amount)) for r in streaming.read_unique_trips(spark, table).collect())
    assert found == [(4, "v2", 40.0), (9, "v1", 90.0), (13, "v3", 2.0)]
