"""Per-bike usage: daily riding, bikes under way, relocations and idle gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockflow.functions.columns import whole_minutes
from dockflow.session import keep_small



def _ten_minutes():
    return F.make_dt_interval(F.lit(0), F.lit(0), F.lit(10), F.lit(0))


def bike_daily_usage(trips: DataFrame) -> DataFrame:
    """Trips and riding seconds (non-negative stated durations) per bike per day."""
    d = F.col("duration_s")
    return (trips.where(F.col("start_ts").isNotNull())
            .groupBy("bike_id", F.to_date("start_ts").alias("date"))
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.coalesce(F.sum(F.when(d >= 0, d)), F.lit(0)).cast("bigint").alias("ride_s")))


def bikes_in_use(trips: DataFrame) -> DataFrame:
    """Trips under way in every ten-minute period from the first start to the last end.

    A trip covers the periods from its start bucket to its end bucket, so it adds
    +1 at its start bucket and -1 ten minutes after its end bucket; the count in
    a period is the running sum of these changes. The running sum is computed in
    two levels, within each day and across day totals, so no task holds more
    than one day of periods (plus one row per day for the day totals).
    """
    ok = trips.where(F.col("start_ts").isNotNull() & F.col("end_ts").isNotNull()
                     & (F.col("end_ts") >= F.col("start_ts")))
    changes = F.array(
        F.struct(F.col("start_bucket").alias("time"), F.lit(1).alias("delta")),
        F.struct((F.col("end_bucket") + _ten_minutes()).alias("time"), F.lit(-1).alias("delta")))
    deltas = keep_small(ok.select(F.inline(changes)).groupBy("time")
                        .agg(F.sum("delta").alias("delta")))
    # The earliest change is the first start bucket and the latest is ten minutes
    # after the last end bucket, so the span comes from the small change table.
    bounds = deltas.agg(F.min("time").alias("lo"),
                        (F.max("time") - _ten_minutes()).alias("hi"))
    # One row per day of the span, then that day's ten-minute marks within the span.
    days = bounds.select("lo", "hi", F.explode(F.sequence(F.to_date("lo"), F.to_date("hi")))
                         .alias("day"))
    day_start = F.col("day").cast("timestamp_ntz")
    day_end = day_start + F.make_dt_interval(F.lit(0), F.lit(23), F.lit(50))
    marks = days.select(F.explode(F.sequence(
        F.greatest(day_start, F.col("lo")), F.least(day_end, F.col("hi")), _ten_minutes()))
        .alias("time"))
    periods = marks.join(deltas, "time", "left").select(
        "time", F.to_date("time").alias("day"), F.coalesce("delta", F.lit(0)).alias("delta"))
    within = Window.partitionBy("day").orderBy("time").rowsBetween(Window.unboundedPreceding, 0)
    day_totals = periods.groupBy("day").agg(F.sum("delta").alias("_day_delta"))
    earlier = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    offsets = day_totals.select("day", F.coalesce(F.sum("_day_delta").over(earlier), F.lit(0))
                                .alias("_offset"))
    return (periods.withColumn("_in_day", F.sum("delta").over(within))
            .join(offsets, "day")
            .select("time", (F.col("_offset") + F.col("_in_day")).cast("bigint").alias("in_use")))


def one_row_per_rental(trips: DataFrame) -> DataFrame:
    """Trips with a start time, one row per rental id: the smallest extract file,
    then the earliest start, then the smallest of the other values.

    A grouped minimum over a struct, so Spark combines rows map-side instead of
    sorting every rental's rows.
    """
    cols = ["extract_file", "start_ts", "end_ts", "bike_id", "start_station_id",
            "end_station_id", "duration_s"]
    first = F.min(F.struct(*cols)).alias("_t")
    return (trips.where(F.col("start_ts").isNotNull()).groupBy("rental_id").agg(first)
            .select("rental_id", *[F.col(f"_t.{c}").alias(c) for c in cols]))


def _consecutive(trips: DataFrame) -> DataFrame:
    rides = one_row_per_rental(trips)
    w = Window.partitionBy("bike_id").orderBy("start_ts", "rental_id")
    return rides.select(
        "bike_id", "rental_id", "start_ts", "end_ts", "start_station_id",
        F.lag("rental_id").over(w).alias("prev_rental_id"),
        F.lag("end_station_id").over(w).alias("prev_end_station_id"),
        F.lag("end_ts").over(w).alias("prev_end_ts"))


def bike_relocations(trips: DataFrame) -> DataFrame:
    """Consecutive trips of a bike where the next starts away from where the last ended."""
    pairs = _consecutive(trips).where(
        F.col("prev_end_station_id").isNotNull() & F.col("start_station_id").isNotNull()
        & (F.col("prev_end_station_id") != F.col("start_station_id")))
    return pairs.select(
        "bike_id", "prev_rental_id", F.col("rental_id").alias("next_rental_id"),
        F.col("prev_end_station_id").alias("from_station"),
        F.col("start_station_id").alias("to_station"),
        whole_minutes("prev_end_ts", "start_ts").alias("gap_minutes"))


def bike_idle_gaps(trips: DataFrame) -> DataFrame:
    """Trips per bike, its first start and last end, and its longest idle gap in minutes."""
    pairs = _consecutive(trips)
    return (pairs.groupBy("bike_id")
            .agg(F.count(F.lit(1)).alias("trips"), F.min("start_ts").alias("first_start"),
                 F.max("end_ts").alias("last_end"),
                 F.max(whole_minutes("prev_end_ts", "start_ts")).alias("longest_idle_minutes")))


def bike_whereabouts(trips: DataFrame) -> DataFrame:
    """Where each bike stands by its last rental line, and since when.

    The last line has the latest start, then the greatest rental id, file name, end time and
    end station (nulls lowest). A bike without an end time or station is still out, since
    its start. A grouped maximum, combined before the shuffle.
    """
    last = F.max(F.struct("start_ts", "rental_id", "extract_file", "end_ts", "end_station_id")).alias("last")
    returned = F.col("last.end_ts").isNotNull() | F.col("last.end_station_id").isNotNull()
    return (trips.where(F.col("start_ts").isNotNull()).groupBy("bike_id").agg(last)
            .select("bike_id", "last.rental_id", returned.alias("returned"), F.col("last.end_station_id").alias("station_id"),
                    F.when(returned, F.col("last.end_ts")).otherwise(F.col("last.start_ts")).alias("since")))
