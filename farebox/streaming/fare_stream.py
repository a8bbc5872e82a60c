"""Incremental fare processing over a landing folder of arriving files.

New fare lines land either as Parquet files with the fare-lines layout
(``line_id, file_name, line_no, arrived_at, line``) or, for the totals and
the leaderboard, as the delivered CSV text files themselves
(``source_format="text"``).  Spark's file source picks up each new file
once, in modification-time order, and records its progress in the
checkpoint folder.

Exactly-once output rests on three things:

* the source offsets and any aggregation state are in the checkpoint, so a
  restarted query resumes after the last committed micro-batch;
* the trip table and the finalized days use Spark's Parquet file sink,
  whose own log of committed files makes appends exactly-once;
* the running totals and the leaderboard are written per micro-batch under
  ``batch_id=<n>/attempt=<id>``; a micro-batch replayed after a crash is
  written as a new attempt with the same values, and readers use one value
  per key and micro-batch, so nothing is ever overwritten or deleted.

Readers (``read_*``) turn those per-batch folders into the current table.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from farebox.operators.cleaning import fare_records
from farebox.operators.ranking import top_k_totals
from farebox.operators.revenue import pickup_date
from farebox.schema import FARE_COLUMNS, FARE_LINE_SCHEMA

BATCH_COLUMN = "batch_id"
ATTEMPT_COLUMN = "attempt"
# Partition column of the trip table sink and its two values.
KIND_COLUMN = "kind"
TRIPS = "trips"
REJECTED = "rejected"


def fare_line_stream(
    spark: SparkSession,
    landing_path: str,
    max_files_per_trigger: int | None = None,
    source_format: str = "parquet",
) -> DataFrame:
    """Streaming DataFrame of fare lines arriving under ``landing_path``.

    ``parquet``: files with the fare-lines layout.  ``text``: delivered CSV
    files; each row is one line with its ``file_name`` (no ``line_id``).
    """
    # By default files much older than the newest one seen are skipped without an
    # error, which loses backfills.  Spark remembers every file it has read instead.
    reader = spark.readStream.option("latestFirst", "false").option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if source_format == "parquet":
        return reader.schema(FARE_LINE_SCHEMA).parquet(landing_path)
    if source_format == "text":
        lines = reader.format("text").option("lineSep", "\n").load(landing_path)
        return lines.select(F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("line"))
    raise ValueError(f"unknown source format {source_format!r}")


# Fields the running totals use; the other amounts are not parsed.
_TOTALS_FIELDS = ("hack_license", "pickup_datetime", "total_amount")


def _valid_trips(lines: DataFrame, keep: tuple[str, ...], columns=_TOTALS_FIELDS) -> DataFrame:
    records = fare_records(lines, keep=keep, columns=columns)
    out = [c for c in FARE_COLUMNS if c in columns]
    return records.where(F.col("reason").isNull()).select(*keep, *out)


def _attempt_path(path: str, batch_id: int) -> str:
    """A new folder for one attempt at writing micro-batch ``batch_id``.

    A micro-batch replayed after a crash is written again under a new
    attempt instead of over the old one; the readers pick one attempt per
    micro-batch, so nothing ever has to be deleted.
    """
    return f"{path.rstrip('/')}/{BATCH_COLUMN}={batch_id}/{ATTEMPT_COLUMN}={uuid.uuid4().hex}"


# Every state partition costs each micro-batch a task and a few files, however little
# it holds, so totals that keep one row per date or driver get few of them.
DATE_STATE_PARTITIONS = 4
DRIVER_STATE_PARTITIONS = 16


@contextmanager
def _settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Session settings for a query started inside the block; the query keeps its own copy."""
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _state_partitions(spark: SparkSession, count: int):
    """A new query started inside the block splits its state into ``count``; a restarted one keeps its split."""
    return _settings(spark, {"spark.sql.shuffle.partitions": str(count)})


def _start(writer, checkpoint_path: str, available_now: bool, processing_time: str | None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint_path)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


# Typed trip table ------------------------------------------------------------


def start_trip_table(
    spark: SparkSession,
    landing_path: str,
    table_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Append newly arrived lines, once each: valid trips to the typed trip
    table, rejected lines with their reason to the quarantine.

    Both live under ``table_path`` as the partitions ``kind=trips`` and
    ``kind=rejected`` of one Parquet file sink, so every line is parsed once.
    The file sink records committed files in its own log and skips a
    micro-batch it has already written, which makes a replay after a crash
    exactly-once without deleting anything.  Read the two tables with
    :func:`read_trip_table` and :func:`read_quarantine`.
    """
    lines = fare_line_stream(spark, landing_path, max_files_per_trigger)
    records = fare_records(lines, keep=("line_id", "file_name", "line_no", "line"))
    valid = F.col("reason").isNull()
    out = records.select(
        F.when(valid, F.lit(TRIPS)).otherwise(F.lit(REJECTED)).alias(KIND_COLUMN),
        "line_id",
        "file_name",
        F.when(~valid, F.col("line_no")).alias("line_no"),
        F.when(~valid, F.col("line")).alias("line"),
        "reason",
        *[F.when(valid, F.col(c)).alias(c) for c in FARE_COLUMNS],
    )
    writer = (
        out.writeStream.format("parquet")
        .option("path", table_path)
        .partitionBy(KIND_COLUMN)
        .outputMode("append")
    )
    return _start(writer, checkpoint_path, available_now, processing_time)


def read_trip_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The typed trip table written by :func:`start_trip_table`."""
    table = spark.read.parquet(table_path)
    return table.where(F.col(KIND_COLUMN) == F.lit(TRIPS)).select("line_id", "file_name", *FARE_COLUMNS)


def read_quarantine(spark: SparkSession, table_path: str) -> DataFrame:
    """The rejected lines written by :func:`start_trip_table`, with their reason."""
    table = spark.read.parquet(table_path)
    return table.where(F.col(KIND_COLUMN) == F.lit(REJECTED)).select(
        "line_id", "file_name", "line_no", "line", "reason"
    )


# Trips without repeats ---------------------------------------------------------

_TRIP = ("medallion", "hack_license", "pickup_datetime")
# The state holds every trip ever seen, so it lives on disk, with one bound on the memory
# of all its partitions, and a micro-batch saves only what it changed.
_STATE_STORE = "spark.sql.streaming.stateStore"
_STATE_ON_DISK = {
    f"{_STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE}.rocksdb.boundedMemoryUsage": "true",
}
TRIP_STATE_PARTITIONS = 48


def start_unique_trips(
    spark: SparkSession,
    landing_path: str,
    table_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Append every trip once, from its first valid line, however late a repeat arrives.

    A trip is a vehicle, driver and pickup time.  The state store holds each trip's
    first line and the time of the micro-batch that brought it.  Spark logs that time
    before a micro-batch runs, so a replay has the same one.  A trip is new when its
    first and latest micro-batch are the same; lines of known trips change nothing.

    A finished attempt at a micro-batch is listed under ``table_path/done``, and
    :func:`read_unique_trips` reads one listed attempt of each, so a crash neither
    loses nor repeats a trip.
    """
    lines = fare_line_stream(spark, landing_path, max_files_per_trigger)
    trips = _valid_trips(lines, keep=("arrived_at", "line_id", "file_name"), columns=FARE_COLUMNS)
    rest = [c for c in FARE_COLUMNS if c not in _TRIP]
    seen = trips.withColumn("batch_time", F.current_timestamp()).groupBy(*_TRIP).agg(
        F.min(F.struct("arrived_at", "line_id", "file_name", *rest)).alias("line"),
        F.min("batch_time").alias("first_batch"),
        F.max("batch_time").alias("last_batch"),
    )
    new = seen.where(F.col("first_batch") == F.col("last_batch")).select("line.*", *_TRIP).select("line_id", "file_name", *FARE_COLUMNS)

    def append_new(batch: DataFrame, batch_id: int) -> None:
        attempt = f"run-{uuid.uuid4().hex}"
        batch.write.mode("errorifexists").parquet(f"{table_path}/trips/{BATCH_COLUMN}={batch_id}/{ATTEMPT_COLUMN}={attempt}")
        done = batch.sparkSession.createDataFrame([(batch_id, attempt)], f"{BATCH_COLUMN} long, {ATTEMPT_COLUMN} string")
        done.coalesce(1).write.mode("append").parquet(f"{table_path}/done")

    writer = new.writeStream.outputMode("update").foreachBatch(append_new)
    with _settings(spark, _STATE_ON_DISK), _state_partitions(spark, TRIP_STATE_PARTITIONS):
        return _start(writer, checkpoint_path, available_now, processing_time)


def read_unique_trips(spark: SparkSession, table_path: str) -> DataFrame:
    """The trips written by :func:`start_unique_trips`: ``line_id``, ``file_name`` and the fare columns."""
    done = spark.read.parquet(f"{table_path}/done").groupBy(BATCH_COLUMN).agg(F.min(ATTEMPT_COLUMN).alias(ATTEMPT_COLUMN))
    trips = spark.read.parquet(f"{table_path}/trips")
    return trips.join(done, [BATCH_COLUMN, ATTEMPT_COLUMN]).select("line_id", "file_name", *FARE_COLUMNS)


# Running totals ----------------------------------------------------------------

_KEYS = {"date": "pickup_date", "driver": "hack_license"}


def start_revenue_totals(
    spark: SparkSession,
    landing_path: str,
    by: str,
    output_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
    source_format: str = "parquet",
) -> StreamingQuery:
    """Keep exact revenue per date (``by="date"``) or per driver (``by="driver"``) current.

    A stateful streaming aggregation holds the exact decimal sum of every
    key in the checkpointed state store.  In update mode each micro-batch
    emits only the keys whose totals changed; they are written as that
    batch's change set.  :func:`read_current_totals` folds the change sets
    into the current table.
    """
    key = _KEYS[by]
    trips = _valid_trips(fare_line_stream(spark, landing_path, max_files_per_trigger, source_format), keep=())
    keyed = trips.select(pickup_date() if by == "date" else F.col(key), "total_amount")
    totals = keyed.groupBy(key).agg(F.sum("total_amount").alias("amount"))

    def write_changes(batch: DataFrame, batch_id: int) -> None:
        # A replayed micro-batch holds the same values for the same keys, so
        # a second attempt folder never changes what the fold returns.
        batch.write.mode("errorifexists").parquet(_attempt_path(output_path, batch_id))

    writer = totals.writeStream.outputMode("update").foreachBatch(write_changes)
    with _state_partitions(spark, DATE_STATE_PARTITIONS if by == "date" else DRIVER_STATE_PARTITIONS):
        return _start(writer, checkpoint_path, available_now, processing_time)


SNAPSHOT_COLUMN = "upto_batch"


def _read_snapshots(spark: SparkSession, snapshot_path: str) -> DataFrame | None:
    """The snapshot table, or None before the first snapshot was written."""
    try:
        return spark.read.parquet(snapshot_path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def _versions(
    spark: SparkSession, output_path: str, key: str, snapshot_path: str | None, upto: int | None = None
) -> DataFrame:
    """``(key, amount, version)`` rows: the newest snapshot, then later change sets.

    Filters on ``batch_id`` prune change-set folders before files are opened.
    """
    changes = spark.read.parquet(output_path)
    if upto is not None:
        changes = changes.where(F.col(BATCH_COLUMN) <= F.lit(upto))
    versions = changes.select(key, "amount", F.col(BATCH_COLUMN).cast("long").alias("version"))
    snapshots = None if snapshot_path is None else _read_snapshots(spark, snapshot_path)
    if snapshots is None:
        return versions
    newest = snapshots.agg(F.max(SNAPSHOT_COLUMN)).first()[0]
    base = snapshots.where(F.col(SNAPSHOT_COLUMN) == F.lit(newest)).select(
        key, "amount", F.lit(newest).cast("long").alias("version")
    )
    return base.unionByName(versions.where(F.col("version") > F.lit(newest)))


def _fold(versions: DataFrame, key: str) -> DataFrame:
    return versions.groupBy(key).agg(F.max_by("amount", "version").alias("amount"))


def read_current_totals(
    spark: SparkSession,
    output_path: str,
    by: str,
    snapshot_path: str | None = None,
) -> DataFrame:
    """Current ``(key, revenue)`` rows: each key's value from its latest change set.

    With ``snapshot_path`` the fold starts from the newest snapshot written
    by :func:`snapshot_totals` and reads only the change sets after it, so
    reading stays proportional to recent activity.
    """
    key = _KEYS[by]
    latest = _fold(_versions(spark, output_path, key, snapshot_path), key)
    return latest.select(key, F.col("amount").cast("double").alias("revenue"))


def snapshot_totals(spark: SparkSession, output_path: str, by: str, snapshot_path: str) -> int:
    """Fold the change sets so far into a new snapshot folder; return its batch id.

    Each snapshot is a new ``upto_batch=<n>`` folder holding every key's
    exact total as of micro-batch ``n``; nothing is deleted.  It can run
    while the stream keeps writing: change sets after ``n`` are left for
    later reads.
    """
    key = _KEYS[by]
    upto = spark.read.parquet(output_path).agg(F.max(BATCH_COLUMN)).first()[0]
    if upto is None:
        raise ValueError("no change sets to snapshot")
    folded = _fold(_versions(spark, output_path, key, snapshot_path, upto=int(upto)), key)
    folded.write.mode("errorifexists").parquet(f"{snapshot_path.rstrip('/')}/{SNAPSHOT_COLUMN}={upto}")
    return int(upto)


# Leaderboard -------------------------------------------------------------------


def start_top_drivers(
    spark: SparkSession,
    landing_path: str,
    output_path: str,
    checkpoint_path: str,
    k: int = 5,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
    source_format: str = "parquet",
) -> StreamingQuery:
    """Replace the top-``k`` driver leaderboard after every arrival.

    Driver totals live in the state store; in complete mode each micro-batch
    sees all of them as a distributed DataFrame and ranks them with a
    per-task top-k, so only ``k`` rows per task reach the final ranking.
    Refunds can lower a total, which is why the ranking is recomputed from
    all totals rather than patched.
    """
    trips = _valid_trips(fare_line_stream(spark, landing_path, max_files_per_trigger, source_format), keep=())
    drivers = trips.where(F.col("hack_license") != F.lit(""))
    totals = drivers.groupBy("hack_license").agg(F.sum("total_amount").alias("amount"))

    def write_leaderboard(batch: DataFrame, batch_id: int) -> None:
        revenue = batch.select("hack_license", F.col("amount").cast("double").alias("revenue"))
        ranked = top_k_totals(revenue, "hack_license", k)
        ranked.repartition(1).write.mode("errorifexists").parquet(_attempt_path(output_path, batch_id))

    writer = totals.writeStream.outputMode("complete").foreachBatch(write_leaderboard)
    with _state_partitions(spark, DRIVER_STATE_PARTITIONS):
        return _start(writer, checkpoint_path, available_now, processing_time)


def read_leaderboard(spark: SparkSession, output_path: str) -> DataFrame:
    """The most recent leaderboard: ``hack_license, revenue, rank``, smallest first."""
    boards = spark.read.parquet(output_path)
    latest = boards.agg(F.max(BATCH_COLUMN)).scalar()
    newest = boards.where(F.col(BATCH_COLUMN) == latest)
    # One attempt of that micro-batch; a replay writes an identical board.
    attempt = newest.agg(F.min(ATTEMPT_COLUMN)).scalar()
    return (
        newest.where(F.col(ATTEMPT_COLUMN) == attempt)
        .select("hack_license", "revenue", "rank")
        .orderBy(F.col("rank").desc())
    )


# Finalized daily revenue -------------------------------------------------------


def event_time(wall_clock: str) -> "F.Column":
    """A wall-clock time as an instant, reading its fields as UTC.

    Watermarks need a zoned timestamp.  Building it from the fields in UTC
    keeps every wall-clock time (also inside a daylight-saving gap) and makes
    day windows line up with calendar dates, whatever the session time zone.
    """
    c = F.col(wall_clock)
    seconds = F.second(c).cast("decimal(8,6)")
    return F.make_timestamp(
        F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.minute(c), seconds, F.lit("UTC")
    ).alias("event_time")


def start_watermarked_daily_revenue(
    spark: SparkSession,
    landing_path: str,
    output_path: str,
    checkpoint_path: str,
    delay: str = "35 days",
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
    source_format: str = "parquet",
) -> StreamingQuery:
    """Daily revenue that is emitted once per date, when the date is final.

    The event time is the pickup time.  The watermark trails the latest
    pickup seen by ``delay``; a date is final once the watermark passes its
    end, and its revenue is then appended exactly once.  Trips that arrive
    after their date was finalized are dropped, which keeps the state
    bounded (the default covers a month that arrives in several files): only dates within ``delay`` of the newest pickup are held.
    """
    trips = _valid_trips(fare_line_stream(spark, landing_path, max_files_per_trigger, source_format), keep=())
    daily = (
        trips.select(event_time("pickup_datetime"), pickup_date(), "total_amount")
        .withWatermark("event_time", delay)
        .groupBy(F.window("event_time", "1 day"), "pickup_date")
        .agg(F.sum("total_amount").cast("double").alias("revenue"))
        .select("pickup_date", "revenue")
    )

    # Append mode emits each final date once; the file sink's commit log
    # keeps a replayed micro-batch from adding it twice.
    writer = daily.writeStream.format("parquet").option("path", output_path).outputMode("append")
    with _state_partitions(spark, DATE_STATE_PARTITIONS):
        return _start(writer, checkpoint_path, available_now, processing_time)


def read_final_daily_revenue(spark: SparkSession, output_path: str) -> DataFrame:
    """Finalized ``(pickup_date, revenue)`` rows written so far."""
    return spark.read.schema("pickup_date date, revenue double").parquet(output_path)
