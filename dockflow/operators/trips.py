"""Trip parsing, departure and arrival counts, and the station activity table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.functions.columns import (
    TRIP_TIME_FORMAT,
    calendar_parts,
    micros_to_time,
    parse_station_id,
    time_micros,
)

PARSED_COLUMNS = [
    "rental_id", "duration_s", "bike_id", "start_ts", "end_ts", "start_station_id",
    "end_station_id", "start_station_name", "end_station_name", "start_bucket",
    "end_bucket", "extract_file",
]

ACTIVITY_COLUMNS = [
    "id", "district", "location", "lat", "lng", "year", "month", "day", "time",
    "start_count", "end_count",
]


def with_parsed_times(raw: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``columns`` of raw journey lines, and both times in microseconds as ``_s_us`` and ``_e_us``.

    The parsed values come out of a one-element generator: filters that later
    test the times (for example ``start_ts IS NOT NULL``) then stay above the
    parse instead of being pushed below it with the parse copied into them.
    """
    parsed = F.array(F.struct(time_micros("start_date", TRIP_TIME_FORMAT).alias("_s_us"),
                              time_micros("end_date", TRIP_TIME_FORMAT).alias("_e_us")))
    return raw.select(*columns, F.inline(parsed))


def typed_columns(bucket_minutes: int = 10) -> list:
    """The typed trip columns as expressions over :func:`with_parsed_times`."""
    return [
        F.col("rental_id").cast("bigint").alias("rental_id"),
        F.col("duration").cast("bigint").alias("duration_s"),
        F.col("bike_id").cast("bigint").alias("bike_id"),
        micros_to_time(F.col("_s_us")).alias("start_ts"),
        micros_to_time(F.col("_e_us")).alias("end_ts"),
        parse_station_id("start_station_id").alias("start_station_id"),
        parse_station_id("end_station_id").alias("end_station_id"),
        F.col("start_station_name"),
        F.col("end_station_name"),
        micros_to_time(F.col("_s_us"), bucket_minutes).alias("start_bucket"),
        micros_to_time(F.col("_e_us"), bucket_minutes).alias("end_bucket"),
        F.col("extract_file"),
    ]


def prepare_trips(raw: DataFrame, bucket_minutes: int = 10) -> DataFrame:
    """Parse raw journey lines into typed trips with time buckets; drops no row.

    Times are read day-first (``d/M/yyyy H:mm[:ss]``) to the minute, station ids
    become numbers (``'0361'`` is 361, junk is null) and each end gets the
    ten-minute bucket it falls in. Each time text is parsed once, in its own
    projection, and the minute and bucket are integer arithmetic on the parse.
    """
    if 60 % bucket_minutes:
        raise ValueError("bucket_minutes must divide 60")
    raws = [c for c in raw.columns if c not in ("_s_us", "_e_us")]
    return with_parsed_times(raw, raws).select(*typed_columns(bucket_minutes))


def trip_endpoints(trips: DataFrame, side: str) -> DataFrame:
    """One end of every trip as ``(station_id, time)``: ``side`` is 'start' or 'end'."""
    if side not in ("start", "end"):
        raise ValueError("side must be 'start' or 'end'")
    return trips.select(F.col(f"{side}_station_id").alias("station_id"),
                        F.col(f"{side}_bucket").alias("time"))


def departure_counts(trips: DataFrame) -> DataFrame:
    """Trips leaving each station per bucket; null ids and buckets form groups."""
    return (trip_endpoints(trips, "start").groupBy("station_id", "time")
            .agg(F.count(F.lit(1)).alias("start_count")))


def arrival_counts(trips: DataFrame) -> DataFrame:
    """Trips reaching each station per bucket; null ids and buckets form groups."""
    return (trip_endpoints(trips, "end").groupBy("station_id", "time")
            .agg(F.count(F.lit(1)).alias("end_count")))


def merge_counts(departures: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Full outer join of departure and arrival counts; missing counts become 0.

    Null keys never match, so a group with a null station or time keeps its own
    row. This is the two-aggregate form; :func:`station_counts` computes the same
    rows in a single pass over the trips.
    """
    d, a = departures.alias("d"), arrivals.alias("a")
    joined = d.join(a, (F.col("d.station_id") == F.col("a.station_id"))
                    & (F.col("d.time") == F.col("a.time")), "full")
    return joined.select(
        F.coalesce("d.station_id", "a.station_id").alias("station_id"),
        F.coalesce("d.time", "a.time").alias("time"),
        F.coalesce("d.start_count", F.lit(0)).cast("bigint").alias("start_count"),
        F.coalesce("a.end_count", F.lit(0)).cast("bigint").alias("end_count"),
    )


def _ends(trips: DataFrame) -> DataFrame:
    """Both ends of every trip stacked as ``(station_id, time, is_departure)``."""
    ends = F.array(
        F.struct(F.col("start_station_id").alias("station_id"),
                 F.col("start_bucket").alias("time"),
                 F.lit(True).alias("is_departure")),
        F.struct(F.col("end_station_id").alias("station_id"),
                 F.col("end_bucket").alias("time"),
                 F.lit(False).alias("is_departure")),
    )
    return trips.select(F.inline(ends))


def station_counts(trips: DataFrame) -> DataFrame:
    """Departures and arrivals per station and bucket in one scan and one shuffle.

    Equal to ``merge_counts(departure_counts(t), arrival_counts(t))``: both trip
    ends are stacked and counted together. Where the station or the bucket is
    null, the outer join would keep departures and arrivals apart, so such ends
    carry their direction in an extra group key; elsewhere that key is null and
    both directions meet in one row. The partial (map-side) aggregation collapses
    each task's rows before the shuffle, so a busy station costs nothing extra.
    """
    ends = _ends(trips)
    keep_apart = F.when(F.col("station_id").isNull() | F.col("time").isNull(),
                        F.col("is_departure"))
    return (ends.groupBy("station_id", "time", keep_apart.alias("_side"))
            .agg(F.count_if("is_departure").alias("start_count"),
                 F.count_if(~F.col("is_departure")).alias("end_count"))
            .drop("_side"))


def with_station_info(counts: DataFrame, stations: DataFrame) -> DataFrame:
    """Attach each docking station's details to its counts.

    Inner join on the station id: unknown or null ids drop out, and a station
    listed n times gives n rows. The station list is a small, fixed-size
    dimension; Spark broadcasts it when its measured size is under the broadcast
    threshold and falls back to a shuffle join otherwise.
    """
    s = stations.select("id", "district", "location", "lat", "lng")
    joined = counts.join(s, counts["station_id"] == s["id"], "inner")
    return calendar_parts(joined, "time").select(*ACTIVITY_COLUMNS)


def station_activity(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Departures and arrivals per docking station per ten-minute bucket.

    ``trips`` are parsed trips (:func:`prepare_trips`). Buckets without trips have
    no row; rows with a null bucket have null year, month and day.
    """
    return with_station_info(station_counts(trips), stations)


def directional_flows(trips: DataFrame) -> DataFrame:
    """Trips per station, bucket, direction and the station at the other end.

    Every trip gives a 'departure' item at its start and an 'arrival' item at its
    end; null values group together. ``trip_count`` sums to twice the trips. Few
    items share a group, so they are dealt out by group before they are counted,
    which keeps the groups that one task holds few.
    """
    items = F.array(
        F.struct(F.col("start_station_id").alias("station_id"),
                 F.col("start_bucket").alias("time"),
                 F.lit("departure").alias("direction"),
                 F.col("end_station_id").alias("other_station_id")),
        F.struct(F.col("end_station_id").alias("station_id"),
                 F.col("end_bucket").alias("time"),
                 F.lit("arrival").alias("direction"),
                 F.col("start_station_id").alias("other_station_id")),
    )
    keys = ["station_id", "time", "direction", "other_station_id"]
    return (trips.select(F.inline(items)).repartition(*keys).groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("trip_count"))
            .select("station_id", F.to_date("time").alias("date"), "time", "direction",
                    "other_station_id", "trip_count"))


def cluster_by_station(trips: DataFrame, n: int | None = None) -> DataFrame:
    """Hash-partition trips by start station so each station's rows share a partition.

    With ``n`` the result has exactly ``n`` partitions; otherwise the session's
    shuffle partition count applies. Adaptive execution may not coalesce or split
    these partitions, because the caller asked for the layout.
    """
    if n is None:
        return trips.repartition("start_station_id")
    return trips.repartition(n, "start_station_id")
