"""The command line runs the jobs end to end."""

import glob
import os

from farebox.__main__ import main
from tests.fare_files import write_files


def test_cli_runs_both_questions(spark, run_dir, capsys):
    fares = write_files(os.path.join(run_dir, "in"))
    assert main(["daily-revenue", "-r", "2", fares, os.path.join(run_dir, "daily")]) == 0
    lines = sorted(line for p in glob.glob(os.path.join(run_dir, "daily", "part-*")) for line in open(p).read().splitlines())
    assert lines == ["2013-01-01\t60.0", "2013-01-02\t85.1", "2013-03-10\t55.0", "2013-12-31\t132.5"]
    code = main(["top-drivers-from-fares", fares, os.path.join(run_dir, "totals"), os.path.join(run_dir, "top")])
    assert code == 0
    printed = capsys.readouterr().out.splitlines()
    assert printed[-1] == "1\tH1\t60.0"


def test_cli_needs_an_output(run_dir, capsys):
    assert main(["daily-revenue", os.path.join(run_dir, "in")]) == 2


def test_cli_streams_totals_from_csv(spark, run_dir):
    from farebox import streaming
    from tests.fare_files import DRIVER_TOTALS

    landing = write_files(os.path.join(run_dir, "landing"))
    out, cp = os.path.join(run_dir, "out"), os.path.join(run_dir, "cp")
    assert main(["stream-totals", "--by", "driver", "--text", landing, out, cp]) == 0
    got = {r.hack_license: r.revenue for r in streaming.read_current_totals(spark, out, "driver").collect()}
    assert got == DRIVER_TOTALS


def test_cli_checks_deliveries(spark, run_dir, capsys):
    fares = write_files(os.path.join(run_dir, "in"))
    assert main(["line-quality", fares, os.path.join(run_dir, "quality")]) == 0
    printed = {line.split("\t")[0]: line.split("\t")[1:] for line in capsys.readouterr().out.splitlines()}
    # lines, header, blank, short, bad_pickup, bad_total, valid
    assert printed["trips_1.csv"] == ["6", "1", "0", "0", "0", "0", "5"]
    assert printed["trips_3.csv"] == ["10", "0", "1", "1", "3", "5", "0"]
