"""The fast field checks accept exactly what the stated patterns accept.

Random texts are generated from alphabets rich in the characters that
matter (digits, signs, points, exponents, blanks, control characters,
full-width digits, date separators) and both forms are evaluated by Spark
over the same rows.
"""

import random

from pyspark.sql import functions as F

from farebox.functions.fare_line import (
    AMOUNT_TYPE,
    FINITE_NUMBER_PATTERN,
    PICKUP_PATTERN,
    parse_amount,
    parse_pickup,
    strip_blanks,
)

AMOUNT_ALPHABET = list("0123456789") * 3 + list(".+-eE \t") + ["\x01", "\x0b", "１", "٣", "N", "a", "I", "$", "\"", ",", "_", "d", "x"]
EDGE_AMOUNTS = [
    "", " ", "0", "-0", "+1", "1.", ".5", "+.5", "-.5e-3", "1e400", "1e-400", "12.345", "-12.345", "0.005",
    "1E+2", "1e", "e1", ".", "+", "-", "1.2.3", "12 3", "\t7.5\t", "\x017.5", "7.5\x01", "１２", "NaN",
    "Infinity", "-Infinity", "7d", "0x1p3", "99999999999999999.99", "9999999999999999.995", "1_000",
]

PICKUP_TEMPLATES = ["2013-02-28 23:59:59", "2013-03-10 02:30:00", "2016-02-29 12:00:00", "0001-01-01 00:00:00"]
EDGE_PICKUPS = [
    "2013-02-30 10:00:00", "2013-01-01 24:00:00", "2013-1-5 01:02:03", "2013", "", "2013-01-01T10:00:00",
    "2013-01-01 10:00:00.5", " 2013-01-01 10:00:0", "2013-01-01 10:00:00 ", "+013-01-01 10:00:00",
    "2013-13-01 08:00:00", "2013-00-10 08:00:00", "2013-01-01 10:60:00", "2013-01-01 10:00:60",
    "２０１３-01-01 10:00:00", "2013/01/01 10:00:00", "2013-01-01  0:00:00", "10000-01-01 00:00:00",
]


def _random_amounts(n, seed=7):
    rng = random.Random(seed)
    return ["".join(rng.choice(AMOUNT_ALPHABET) for _ in range(rng.randint(0, 8))) for _ in range(n)]


def _random_pickups(n, seed=11):
    rng = random.Random(seed)
    out = []
    for _ in range(n):
        text = list(rng.choice(PICKUP_TEMPLATES))
        for _ in range(rng.randint(0, 2)):
            pos = rng.randrange(len(text) + 1)
            op = rng.random()
            char = rng.choice("0123456789 -:T.+١")
            if op < 0.4 and pos < len(text):
                text[pos] = char
            elif op < 0.7:
                text.insert(pos, char)
            elif pos < len(text):
                del text[pos]
        out.append("".join(text))
    return out


def test_amount_check_matches_pattern(spark):
    texts = EDGE_AMOUNTS + _random_amounts(4000)
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    bare = strip_blanks(F.col("text"))
    stated = F.when(bare.rlike(FINITE_NUMBER_PATTERN), bare.try_cast(AMOUNT_TYPE))
    diff = df.where(~parse_amount(F.col("text")).eqNullSafe(stated))
    assert diff.collect() == []
    assert df.where(parse_amount(F.col("text")).isNotNull()).count() > 500


def test_pickup_check_matches_pattern(spark):
    texts = EDGE_PICKUPS + PICKUP_TEMPLATES + _random_pickups(4000)
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    text = F.col("text")
    stated = F.when(text.rlike(PICKUP_PATTERN), text.try_cast("timestamp_ntz"))
    diff = df.where(~parse_pickup(text).eqNullSafe(stated))
    assert diff.collect() == []
    assert df.where(parse_pickup(text).isNotNull()).count() > 100
