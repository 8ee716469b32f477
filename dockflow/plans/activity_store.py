"""Keeping the stored station activity table current: full rebuilds, day overwrites,
incremental file-by-file builds and merges of late batches.

The stored table is Snappy Parquet partitioned by year, month and day; rows
with a null bucket sit in the default partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from dockflow.operators import trips as tr
from dockflow.session import keep_small, scratch_path
from dockflow.sinks.tables import (
    Ledger,
    in_partitions,
    merge_once,
    touched,
)
from dockflow.sinks.writers import (
    DAILY,
    compact,
    overwrite_partitions,
    write_compact,
)
from dockflow.sources.readers import read_stations, read_trips
from dockflow.sources.tables import Tables

ACTIVITY_SCHEMA = StructType([
    StructField("id", LongType()), StructField("district", StringType()),
    StructField("location", StringType()), StructField("lat", DoubleType()),
    StructField("lng", DoubleType()), StructField("time", TimestampNTZType()),
    StructField("start_count", LongType()), StructField("end_count", LongType()),
    StructField("year", IntegerType()), StructField("month", IntegerType()),
    StructField("day", IntegerType()),
])


def read_activity(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored station activity table back in the output column order."""
    return spark.read.schema(ACTIVITY_SCHEMA).parquet(path).select(*tr.ACTIVITY_COLUMNS)


def station_activity_job(spark: SparkSession, trips_glob: str, stations_path: str,
                         output: str, mode: str = "append") -> DataFrame:
    """The trip job from files to files: read trip exports and the station list with
    explicit schemas, build station activity and write it by day.

    Each run writes one Snappy Parquet file per day partition, days in
    parallel (the table is aggregated, so a day is small). ``mode='append'``
    adds to an existing table, as every run of the trip job always did;
    ``mode='overwrite'`` replaces only the days this input produces.
    """
    activity = tr.station_activity(tr.prepare_trips(read_trips(spark, trips_glob)),
                                   read_stations(spark, stations_path))
    if mode == "overwrite":
        overwrite_partitions(compact(activity, DAILY), output, DAILY)
    else:
        write_compact(activity, output, DAILY, mode)
    return activity


def compact_activity_files(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Write station activity with one data file per day partition, and read it back.

    Rows are hashed to tasks by their day, so each day is written by one task
    while days are written in parallel. Without ``output`` the table goes to a
    fresh folder below the session's checkpoint folder.
    """
    t = Tables(spark, root)
    activity = tr.station_activity(tr.prepare_trips(t.journeys), t.docks)
    target = output or scratch_path(spark, "activity_compact")
    write_compact(activity, target, DAILY)
    return read_activity(spark, target)


def station_activity_overwrite_days(spark: SparkSession, root: str,
                                    output: str | None = None) -> DataFrame:
    """Rebuild station activity, replacing only the day partitions the input produces.

    Rerunning, or running again after a stop, leaves exactly one copy of each
    day; other days of the table stay as they were. Returns the stored rows of
    the days this input produces.
    """
    t = Tables(spark, root)
    activity = tr.station_activity(tr.prepare_trips(t.journeys), t.docks)
    target = output or scratch_path(spark, "activity_days")
    overwrite_partitions(activity, target, DAILY)
    stored = read_activity(spark, target)
    return in_partitions(stored, touched(activity, DAILY), DAILY).select(*tr.ACTIVITY_COLUMNS)


# --- incremental build from per-file counts -------------------------------------

MONTH_FILE = ("year", "month", "extract_file")

def _file_counts(trips: DataFrame) -> DataFrame:
    """Departure and arrival counts per export file, station, bucket and side."""
    stacked = trips.select("extract_file", F.inline(F.array(
        F.struct(F.col("start_station_id").alias("station_id"),
                 F.col("start_bucket").alias("time"), F.lit(True).alias("is_departure")),
        F.struct(F.col("end_station_id").alias("station_id"),
                 F.col("end_bucket").alias("time"), F.lit(False).alias("is_departure")))))
    side = F.when(F.col("station_id").isNull() | F.col("time").isNull(), F.col("is_departure"))
    counts = (stacked.groupBy("extract_file", "station_id", "time", side.alias("side"))
              .agg(F.count_if("is_departure").alias("start_count"),
                   F.count_if(~F.col("is_departure")).alias("end_count")))
    return counts.withColumns({"year": F.year("time"), "month": F.month("time"),
                               "day": F.dayofmonth("time")})


def _activity_from_counts(counts: DataFrame, stations: DataFrame) -> DataFrame:
    merged = (counts.groupBy("station_id", "time", "side")
              .agg(F.sum("start_count").cast("bigint").alias("start_count"),
                   F.sum("end_count").cast("bigint").alias("end_count"))
              .drop("side"))
    return tr.with_station_info(merged, stations)


def update_activity_incrementally(spark: SparkSession, raw_trips: DataFrame,
                                  stations: DataFrame, table_path: str,
                                  state_path: str) -> int:
    """Fold export files not yet processed into the stored station activity table.

    1. Lines of files not in the ledger are counted per file, station, bucket
       and side, and the counts are written to ``state_path/counts`` with
       dynamic partition overwrite (by month and file), so a repeat writes the
       same files again.
    2. The days those counts touch are recomputed from the counts of every
       file and replaced whole in ``table_path``; a bucket fed by several files
       gets their combined counts.
    3. The files are recorded in the ledger, last.

    A stop at any point is repaired by running again. Returns the number of
    new files.
    """
    ledger = Ledger(spark, f"{state_path}/ledger")
    done = ledger.done().select(F.col("batch_id").alias("extract_file"))
    new_raw = raw_trips.join(done, "extract_file", "left_anti")
    # The names are few and needed at every step; the lines are read once to find them.
    new_files = keep_small(new_raw.select("extract_file").distinct())
    n_new = new_files.count()
    if n_new == 0:
        return 0
    counts = _file_counts(tr.prepare_trips(new_raw))
    counts_path = f"{state_path}/counts"
    overwrite_partitions(counts, counts_path, MONTH_FILE)
    stored = spark.read.parquet(counts_path)
    days = keep_small(touched(in_partitions(stored, new_files, ("extract_file",)), DAILY))
    months = days.select("year", "month").distinct()
    all_counts = in_partitions(in_partitions(stored, months, ("year", "month")), days, DAILY)
    overwrite_partitions(_activity_from_counts(all_counts, stations), table_path, DAILY)
    ledger.record(new_files.select(F.col("extract_file").alias("batch_id")))
    return n_new


# --- merge of a late batch into the stored table ---------------------------------

def _stored_counts(stored: DataFrame) -> DataFrame:
    """Counts per (station, bucket, side) from stored rows; a dock listed n times
    repeats its counts n times, so one copy is taken."""
    side = F.when(F.col("time").isNull(), F.col("start_count") > 0)
    return (stored.groupBy(F.col("id").alias("station_id"), "time", side.alias("side"))
            .agg(F.max("start_count").alias("start_count"),
                 F.max("end_count").alias("end_count")))


def merge_batch(spark: SparkSession, batch_raw: DataFrame, stations: DataFrame,
                table_path: str, ledger_path: str, batch_id: str,
                staging_root: str | None = None) -> bool:
    """Merge a batch of further trip lines into the stored station activity table.

    Counts of existing (station, bucket) rows grow by the batch's departures and
    arrivals, new pairs are inserted, and days the batch does not touch are not
    rewritten. A batch already in the ledger is skipped, and one that was stopped
    halfway is finished without being counted twice. Returns whether the batch was
    merged.
    """
    def merged() -> DataFrame:
        delta = tr.station_counts(tr.prepare_trips(batch_raw))
        side = F.when(F.col("station_id").isNull() | F.col("time").isNull(),
                      F.col("start_count") > 0)
        delta = delta.select("station_id", "time", side.alias("side"), "start_count", "end_count")
        days = delta.select(F.year("time").alias("year"), F.month("time").alias("month"),
                            F.dayofmonth("time").alias("day")).distinct()
        stored = in_partitions(read_activity(spark, table_path), days, DAILY)
        counts = (_stored_counts(stored).unionByName(delta)
                  .groupBy("station_id", "time", "side")
                  .agg(F.sum("start_count").cast("bigint").alias("start_count"),
                       F.sum("end_count").cast("bigint").alias("end_count"))
                  .drop("side"))
        return tr.with_station_info(counts, stations)

    return merge_once(spark, batch_id, merged, table_path, DAILY, ledger_path, staging_root)


def _station_activity_sql() -> str:
    from dockflow.plans.trip_tables import STATION_ACTIVITY_SQL
    return STATION_ACTIVITY_SQL


# Both stored layouts hold exactly the rows of station activity.
COMPACT_ACTIVITY_FILES_SQL = _station_activity_sql()
STATION_ACTIVITY_OVERWRITE_DAYS_SQL = _station_activity_sql()
