"""Data model of the fare analytics tables.

Three inputs exist:

* **fare lines** – one row per physical line of a delivered CSV file
  (``line_id, file_name, line_no, arrived_at, line``);
* **trip fares** – the same eleven fields already typed by a loader;
* **total lines** – one row per line of saved ``id<TAB>revenue`` files
  (``line_id, file_name, line_no, line``).

Revenue is always field 10 (``total_amount``) as given, never recomputed
from the other amounts.  Amounts are summed as exact decimals and only the
final sum is turned into a double.
"""

from __future__ import annotations

from pyspark.sql import types as T

AMOUNT_TYPE = T.DecimalType(18, 2)

# First field of a schema header line.
HEADER_FIRST_FIELD = "medallion"
# A data line carries at least this many comma-separated fields.
MIN_FIELDS = 11

# The eleven positional fields of a fare line: name and how it is read.
FARE_FIELDS = (
    ("medallion", "text"),
    ("hack_license", "text"),
    ("vendor_id", "text"),
    ("pickup_datetime", "pickup"),
    ("payment_type", "text"),
    ("fare_amount", "amount"),
    ("surcharge", "amount"),
    ("mta_tax", "amount"),
    ("tip_amount", "amount"),
    ("tolls_amount", "amount"),
    ("total_amount", "amount"),
)
FARE_COLUMNS = tuple(name for name, _ in FARE_FIELDS)

TRIP_SCHEMA = T.StructType(
    [
        T.StructField("medallion", T.StringType()),
        T.StructField("hack_license", T.StringType()),
        T.StructField("vendor_id", T.StringType()),
        T.StructField("pickup_datetime", T.TimestampNTZType()),
        T.StructField("payment_type", T.StringType()),
        T.StructField("fare_amount", AMOUNT_TYPE),
        T.StructField("surcharge", AMOUNT_TYPE),
        T.StructField("mta_tax", AMOUNT_TYPE),
        T.StructField("tip_amount", AMOUNT_TYPE),
        T.StructField("tolls_amount", AMOUNT_TYPE),
        T.StructField("total_amount", AMOUNT_TYPE),
    ]
)

FARE_LINE_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("arrived_at", T.TimestampNTZType()),
        T.StructField("line", T.StringType()),
    ]
)

TOTAL_LINE_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

# Table names inside a warehouse folder: <folder>/<name>.parquet
FARE_LINES = "fare_lines"
TRIP_FARES = "trip_fares"
TOTAL_LINES = "total_lines"
