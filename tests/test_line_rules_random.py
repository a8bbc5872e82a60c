"""The Spark loaders agree with a plain-Python reading of the line rules.

Lines are made up by damaging valid fare lines at random: byte-order marks,
carriage returns, missing or extra fields, padded, signed, exponent and
unreadable totals, impossible or oddly written pickup times, headers.
"""

import datetime as dt
import random
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from farebox.operators import cleaning

PICKUP = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}")
NUMBER = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
CENT = Decimal("0.01")
LIMIT = Decimal("1e16")


def read_amount(text):
    if text is None:
        return None
    bare = text.strip(" \t")
    if not NUMBER.fullmatch(bare):
        return None
    try:
        value = Decimal(bare)
        if abs(value) >= LIMIT:
            return None
        return value.quantize(CENT, rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None


def read_pickup(text):
    if text is None or not PICKUP.fullmatch(text):
        return None
    try:
        return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def reason_of(line):
    if line.startswith("\ufeff"):
        line = line[1:]
    if line.endswith("\r"):
        line = line[:-1]
    fields = line.split(",")
    if fields[0] == "medallion":
        return "header", None
    if line == "":
        return "blank", None
    if len(fields) < 11:
        return "short", None
    if read_pickup(fields[3]) is None:
        return "bad_pickup", None
    total = read_amount(fields[10])
    if total is None:
        return "bad_total", None
    return None, total


BASE = "AAA,BBB,V1,2013-03-10 02:30:00,CRD,9.5,0.5,0.5,1,0,11.5"
TOTALS = ["11.5", " 11.5 ", "+7", "-0.005", "1.2e3", "1E-3", ".5", "5.", "12.345", "abc", "", "NaN", "Infinity",
          "-Infinity", '"3"', "$3", "\uff11\uff12", "1e20", "\t4\t", "0x10", "7d", "1_0", "--1", "2.675"]
PICKUPS = ["2013-03-10 02:30:00", "2013-02-30 10:00:00", "2013-1-5 01:02:03", "2013", "", "2013-01-01T10:00:00",
           "2013-01-01 10:00:00.5", "2013-12-31 23:59:59", "2016-02-29 00:00:00", "2013-01-01 24:00:00"]


def damaged(rng):
    fields = BASE.split(",")
    fields[10] = rng.choice(TOTALS)
    fields[3] = rng.choice(PICKUPS)
    roll = rng.random()
    if roll < 0.1:
        fields = fields[: rng.randrange(1, 11)]
    elif roll < 0.2:
        fields = fields + ["extra"] * rng.randrange(1, 3)
    elif roll < 0.25:
        fields = ["medallion"] + fields[1:]
    elif roll < 0.28:
        fields = [""]
    line = ",".join(fields)
    if rng.random() < 0.1:
        line = "\ufeff" + line
    if rng.random() < 0.2:
        line = line + "\r"
    return line


def test_loaders_follow_the_rules(spark):
    rng = random.Random(13)
    lines = [damaged(rng) for _ in range(3000)]
    df = spark.createDataFrame(list(enumerate(lines)), "line_id bigint, line string")
    expected = {i: reason_of(line) for i, line in enumerate(lines)}

    trips = {r.line_id: r.total_amount for r in cleaning.drop_malformed_rows(df).collect()}
    rejected = {r.line_id: r.reason for r in cleaning.quarantine_lines(df, keep=("line_id",)).collect()}
    assert set(trips) | set(rejected) == set(expected)
    for i, (reason, total) in expected.items():
        if reason is None:
            assert trips.get(i) == total, lines[i]
        else:
            assert rejected.get(i) == reason, lines[i]
    assert 200 < len(trips) < 2800
