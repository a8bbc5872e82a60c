"""Command line: run the fare jobs with ``python -m farebox`` or ``spark-submit``.

    python -m farebox daily-revenue  [-r N] INPUT... OUTPUT
    python -m farebox driver-revenue [-r N] INPUT... OUTPUT
    python -m farebox top-drivers    [-k K] TOTALS... OUTPUT
    python -m farebox top-drivers-from-fares [-r N] [-k K] INPUT... TOTALS OUTPUT
    python -m farebox line-quality INPUT... OUTPUT
    python -m farebox stream-totals --by date|driver [--text] [--every T] LANDING OUTPUT CHECKPOINT
    python -m farebox stream-trips [--every T] LANDING TABLE CHECKPOINT

INPUT is a folder, file or glob of delivered fare files; TOTALS a folder of
saved ``id<TAB>revenue`` files.  ``-r`` is the number of output shards.
Outputs must not exist yet.  The master and resources come from
``spark-submit`` (or ``--master`` when run with plain Python).

The stream commands process every file that has landed and stop; with
``--every`` (for example ``"1 minute"``) they keep running on that trigger.
``--text`` reads the delivered CSV files themselves instead of Parquet fare
lines.
"""

from __future__ import annotations

import argparse
import sys

from farebox import streaming
from farebox.plans import jobs
from farebox.session import build_session


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="farebox", description="Taxi fare revenue jobs on Spark")
    parser.add_argument("--master", default=None, help="Spark master when not run by spark-submit")
    sub = parser.add_subparsers(dest="command", required=True)

    daily = sub.add_parser("daily-revenue", help="revenue per pickup date")
    daily.add_argument("-r", "--shards", type=int, default=jobs.DEFAULT_SHARDS)
    daily.add_argument("paths", nargs="+", metavar="PATH")

    driver = sub.add_parser("driver-revenue", help="revenue per driver id")
    driver.add_argument("-r", "--shards", type=int, default=jobs.DEFAULT_SHARDS)
    driver.add_argument("paths", nargs="+", metavar="PATH")

    top = sub.add_parser("top-drivers", help="top drivers from saved driver totals")
    top.add_argument("-k", type=int, default=5)
    top.add_argument("paths", nargs="+", metavar="PATH")

    both = sub.add_parser("top-drivers-from-fares", help="driver totals, then the top drivers")
    both.add_argument("-r", "--shards", type=int, default=jobs.DEFAULT_SHARDS)
    both.add_argument("-k", type=int, default=5)
    both.add_argument("paths", nargs="+", metavar="PATH")

    quality = sub.add_parser("line-quality", help="per delivered file, line counts by outcome")
    quality.add_argument("paths", nargs="+", metavar="PATH")

    totals = sub.add_parser("stream-totals", help="keep revenue per date or driver current")
    totals.add_argument("--by", choices=["date", "driver"], required=True)
    totals.add_argument("--text", action="store_true", help="landing folder holds delivered CSV files")
    totals.add_argument("--every", default=None, help="processing-time trigger; default: run to catch up")
    totals.add_argument("paths", nargs=3, metavar="PATH")

    trips = sub.add_parser("stream-trips", help="append arriving lines to the trip table and quarantine")
    trips.add_argument("--every", default=None, help="processing-time trigger; default: run to catch up")
    trips.add_argument("paths", nargs=3, metavar="PATH")
    return parser


def _stream(args, spark) -> int:
    landing, output, checkpoint = args.paths
    once = args.every is None
    if args.command == "stream-totals":
        source = "text" if args.text else "parquet"
        query = streaming.start_revenue_totals(
            spark, landing, args.by, output, checkpoint, None, once, args.every, source
        )
    else:
        query = streaming.start_trip_table(spark, landing, output, checkpoint, None, once, args.every)
    query.awaitTermination()
    return 0


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    if args.command.startswith("stream-"):
        return _stream(args, build_session(master=args.master))
    need = 3 if args.command == "top-drivers-from-fares" else 2
    if len(args.paths) < need:
        print(f"{args.command}: give input path(s) and {need - 1} output path(s)", file=sys.stderr)
        return 2
    spark = build_session(master=args.master)
    if args.command == "daily-revenue":
        result = jobs.daily_revenue_job(spark, args.paths[:-1], args.paths[-1], args.shards)
    elif args.command == "driver-revenue":
        result = jobs.driver_revenue_job(spark, args.paths[:-1], args.paths[-1], args.shards)
    elif args.command == "line-quality":
        result = jobs.line_quality_job(spark, args.paths[:-1], args.paths[-1])
        for row in result.orderBy("file_name").collect():
            print("\t".join(str(v) for v in row))
    elif args.command == "top-drivers":
        result = jobs.top_drivers_from_totals_job(spark, args.paths[:-1], args.paths[-1], args.k)
    else:
        result = jobs.top_drivers_job(spark, args.paths[:-2], args.paths[-2], args.paths[-1], args.k, args.shards)
    if args.command in ("top-drivers", "top-drivers-from-fares"):
        for row in result.collect():
            print(f"{row.rank}\t{row.hack_license}\t{row.revenue}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
