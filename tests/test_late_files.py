"""Files that arrive with old modification times, as backfills and copies do."""

import os
import time

from farebox.streaming.fare_stream import fare_line_stream


def test_old_file_is_read_after_a_restart(spark, run_dir):
    landing = os.path.join(run_dir, "landing")
    os.mkdir(landing)

    def arrive(name, days_old):
        path = os.path.join(landing, name)
        with open(path, "w") as file:
            file.write(f"{name}\n")
        then = time.time() - days_old * 86400
        os.utime(path, (then, then))
        lines = fare_line_stream(spark, landing, source_format="text")
        query = lines.writeStream.option("checkpointLocation", f"{run_dir}/checkpoint").trigger(availableNow=True).start(f"{run_dir}/out", format="parquet")
        query.awaitTermination()

    arrive("new.csv", 0)
    arrive("old.csv", 60)
    assert sorted(r.line for r in spark.read.parquet(f"{run_dir}/out").collect()) == ["new.csv", "old.csv"]
