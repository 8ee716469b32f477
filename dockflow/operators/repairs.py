"""Restoring what damaged trip lines lost, from the line itself and from other lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockflow.functions.columns import micros_to_time, wall_micros, whole_seconds
from dockflow.session import keep_small

REPAIRED = ["start_ts", "end_ts", "duration_s", "start_station_id", "end_station_id"]

_HALF_MINUTE_US = 30_000_000
#: Stated durations from about 3,000 years on can't give a time.
_LONGEST_S = 10 ** 11


def _name(side: str) -> Column:
    """A station name without outer blanks and in lower case; blank names count as none."""
    name = F.lower(F.trim(f"{side}_station_name"))
    return F.when(name != "", name)


def named_stations(trips: DataFrame) -> DataFrame:
    """Station names that all trip ends with an id give to one and the same id.

    Columns ``name`` and ``id``: one row per name, a small table whatever the trips.
    """
    ends = trips.select(F.inline(F.array(*[
        F.struct(_name(side).alias("name"), F.col(f"{side}_station_id").alias("id")) for side in ("start", "end")])))
    known = (ends.where(F.col("name").isNotNull() & F.col("id").isNotNull()).groupBy("name")
             .agg(F.min("id").alias("id"), F.max("id").alias("most")))
    return known.where("id = most").select("name", "id")


def repair_journeys(trips: DataFrame) -> DataFrame:
    """Parsed trips with missing times, durations and station ids filled where possible.

    A missing time follows from the other one and the stated duration, to the nearest
    minute; a missing or negative duration from both times; a missing station id from the
    station's name, if that name always goes with one id. Repairs build on what the lines
    say, never on another repair. ``repairs`` lists the repaired columns. No row is lost.
    """
    names = keep_small(named_stations(trips))
    # A name is only looked up where the id is missing.
    wanted = trips.withColumns({f"_{side}_name": F.when(F.col(f"{side}_station_id").isNull(), _name(side))
                                for side in ("start", "end")})
    for side in ("start", "end"):
        ids = names.select(F.col("name").alias(f"_{side}_name"), F.col("id").alias(f"_{side}_found"))
        wanted = wanted.join(ids, f"_{side}_name", "left")
    start, end, duration = F.col("start_ts"), F.col("end_ts"), F.col("duration_s")
    span_us = F.when(duration.between(0, _LONGEST_S), duration * 1_000_000)
    seconds = whole_seconds(start, end)
    found = {
        "start_ts": F.when(start.isNull(), micros_to_time(wall_micros(end) - span_us + _HALF_MINUTE_US)),
        "end_ts": F.when(end.isNull(), micros_to_time(wall_micros(start) + span_us + _HALF_MINUTE_US)),
        "duration_s": F.when((duration.isNull() | (duration < 0)) & (seconds >= 0), seconds),
        "start_station_id": F.col("_start_found"),
        "end_station_id": F.col("_end_found"),
    }
    filled = wanted.select("rental_id", "bike_id", "extract_file", *REPAIRED,
                           *[column.alias(f"_{c}") for c, column in found.items()])
    return filled.select(
        "rental_id", "bike_id", "extract_file", *[F.coalesce(f"_{c}", c).alias(c) for c in REPAIRED],
        F.concat_ws(",", *[F.when(F.col(f"_{c}").isNotNull(), F.lit(c)) for c in REPAIRED]).alias("repairs"))
