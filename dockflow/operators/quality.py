"""Data-quality checks on the raw trip lines and the docking-station list."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.functions.columns import whole_minutes, whole_seconds
from dockflow.operators.trips import PARSED_COLUMNS, typed_columns, with_parsed_times
from dockflow.session import keep_small

RAW_JOURNEY_COLUMNS = ["rental_id", "duration", "bike_id", "end_date", "end_station_id",
                       "end_station_name", "start_date", "start_station_id",
                       "start_station_name", "extract_file"]


def annotate_journeys(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Raw journey columns (and those in ``keep``), the parsed trip as struct ``parsed``, and ``reason``.

    ``reason`` is null for a usable line; otherwise the first of
    'bad_start_time', 'bad_start_station', 'bad_end_time', 'bad_end_station' and
    'negative_duration' that applies. Unreturned rentals (no end) are usable.
    """
    columns = [*RAW_JOURNEY_COLUMNS, *keep]
    with_parsed = with_parsed_times(raw, columns).select(*columns, F.struct(*typed_columns()).alias("parsed"))

    def p(c: str):
        return F.col(f"parsed.{c}")

    reason = (F.when(p("start_ts").isNull(), "bad_start_time")
              .when(p("start_station_id").isNull(), "bad_start_station")
              .when(F.col("end_date").isNotNull() & p("end_ts").isNull(), "bad_end_time")
              .when(F.col("end_station_id").isNotNull() & p("end_station_id").isNull(),
                    "bad_end_station")
              .when(p("duration_s") < 0, "negative_duration"))
    return with_parsed.withColumn("reason", reason)


def valid_journeys(annotated: DataFrame) -> DataFrame:
    """Parsed trips of the usable lines, repeats kept."""
    return annotated.where(F.col("reason").isNull()).select("parsed.*").select(*PARSED_COLUMNS)


def quarantined_journeys(annotated: DataFrame) -> DataFrame:
    """Unusable lines with their raw columns and the reason."""
    return annotated.where(F.col("reason").isNotNull()).select(*RAW_JOURNEY_COLUMNS, "reason")


def deduplicate_journeys(raw: DataFrame) -> DataFrame:
    """One row per distinct export line, ignoring the file it came from.

    Lines are equal when every column but ``extract_file`` is equal (nulls equal
    nulls); the kept line names the smallest file. Most lines are distinct, so they
    are dealt out by their values before any are grouped: a task then holds the
    distinct lines of one small part instead of those of a large stretch of a file.
    """
    keys = [c for c in RAW_JOURNEY_COLUMNS if c != "extract_file"]
    return (raw.repartition(*keys).groupBy(*keys).agg(F.min("extract_file").alias("extract_file"))
            .select(*RAW_JOURNEY_COLUMNS))


def late_journeys(trips: DataFrame, days: int = 7) -> DataFrame:
    """Trip lines whose end lies more than ``days`` before the latest end in their file.

    The latest end per file is a small aggregate (one row per export file). It is
    saved first, so that Spark knows its size and need not shuffle the trips to join it.
    """
    ends = trips.where(F.col("end_ts").isNotNull())
    file_end = keep_small(ends.groupBy("extract_file").agg(F.max("end_ts").alias("file_end")))
    late = (ends.join(file_end, "extract_file")
            .where(F.col("end_ts") < F.col("file_end") - F.make_dt_interval(F.lit(days))))
    return late.select("rental_id", "extract_file", "end_ts", "file_end",
                       whole_minutes("end_ts", "file_end").alias("lag_minutes"))


def _station_ends(trips: DataFrame, with_names: bool = False) -> DataFrame:
    def fields(side: str) -> list:
        cols = [F.col(f"{side}_station_id").alias("station_id"), F.col(f"{side}_ts").alias("ts")]
        if with_names:
            cols.append(F.trim(F.col(f"{side}_station_name")).alias("name"))
        return cols

    ends = F.array(F.struct(*fields("start")), F.struct(*fields("end")))
    return trips.select(F.inline(ends)).where(F.col("station_id").isNotNull())


def unknown_station_trips(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Station ids used by trips but absent from the station list, with use and period.

    Ends are counted per id first; only that small result meets the station list.
    """
    per_id = (_station_ends(trips).groupBy("station_id")
              .agg(F.count(F.lit(1)).alias("trip_ends"), F.min("ts").alias("first_seen"),
                   F.max("ts").alias("last_seen")))
    known = stations.select(F.col("id").alias("station_id"))
    return per_id.join(known, "station_id", "left_anti")


def docks_validated(stations: DataFrame) -> DataFrame:
    """Station ids whose entries are repeated, conflicting or incomplete."""
    row = F.struct("id", "district", "location", "lat", "lng")
    out = (stations.groupBy("id")
           .agg(F.count(F.lit(1)).alias("row_count"),
                F.count_distinct(row).alias("distinct_rows"),
                F.bool_or(F.col("district").isNull()).alias("null_district"),
                F.bool_or(F.col("lat").isNull() | F.col("lng").isNull()).alias("null_coords"),
                (F.max("lat") - F.min("lat")).alias("lat_spread"),
                (F.max("lng") - F.min("lng")).alias("lng_spread")))
    return out.where((F.col("row_count") > 1) | F.col("null_district") | F.col("null_coords"))


def station_name_history(trips: DataFrame) -> DataFrame:
    """Every (trimmed) name a station id was exported under, with its use and period."""
    ends = _station_ends(trips, with_names=True).where(F.col("name").isNotNull())
    return (ends.groupBy("station_id", "name")
            .agg(F.count(F.lit(1)).alias("uses"), F.min("ts").alias("first_seen"),
                 F.max("ts").alias("last_seen")))


def duration_consistency(trips: DataFrame, tolerance_s: int = 120) -> DataFrame:
    """Trips whose stated duration is negative or disagrees with their times."""
    rows = trips.where(F.col("duration_s").isNotNull() & F.col("start_ts").isNotNull()
                       & F.col("end_ts").isNotNull())
    span = whole_seconds("start_ts", "end_ts")
    issue = (F.when(F.col("duration_s") < 0, "negative")
             .when(F.abs(F.col("duration_s") - span) > tolerance_s, "mismatch"))
    return (rows.select("rental_id", "extract_file", "duration_s", span.alias("span_s"),
                        issue.alias("issue"))
            .where(F.col("issue").isNotNull()))
