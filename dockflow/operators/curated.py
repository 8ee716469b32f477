"""The clean trip table: each rental once, with districts and the weather at its start."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockflow.operators.stations import station_districts
from dockflow.operators.weather import for_site
from dockflow.operators.weather_stats import rain_latest_version, weather_latest_version
from dockflow.session import keep_small

RENTAL_COLUMNS = ["rental_id", "bike_id", "start_ts", "end_ts", "duration_s", "start_station_id", "end_station_id"]


def latest_before(times: DataFrame, events: DataFrame, time: str) -> DataFrame:
    """For each distinct ``time`` of ``times``, the latest of ``events`` at or before it.

    ``events`` has one row per ``time``; its row comes as a struct ``found``, null where no
    event is that early. Both sides are put in one order and each time takes over the last
    event seen. That is done day by day, and one row a day hands the last event on to the
    following days, so no task holds more than the distinct times of a day.
    """
    day = F.to_date(time)
    marks = (times.select(time).where(F.col(time).isNotNull()).distinct()
             .withColumn("found", F.lit(None).cast(events.select(F.struct("*")).schema[0].dataType)))
    lines = keep_small(marks.withColumn("asks", F.lit(True)).unionByName(
        events.select(time, F.struct("*").alias("found"), F.lit(False).alias("asks"))).withColumn("day", day))
    # An event counts for its own time, so it comes before a question at that time.
    in_order = Window.partitionBy("day").orderBy(time, "asks").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = lines.groupBy("day").agg(F.max_by("found", F.when(F.col("found").isNotNull(), F.col(time))).alias("last"))
    handed_on = days.select("day", F.last("last", ignorenulls=True).over(earlier).alias("handed_on"))
    return (lines.withColumn("in_day", F.last("found", ignorenulls=True).over(in_order)).where("asks")
            .join(handed_on, "day").select(time, F.coalesce("in_day", "handed_on").alias("found")))


def latest_rental_lines(trips: DataFrame) -> DataFrame:
    """One row per rental: its line in the last file by name, then the greatest values.

    A grouped maximum, combined before the shuffle; nulls are lowest.
    """
    order = ["extract_file", "start_ts", "end_ts", "duration_s", "start_station_id", "end_station_id", "bike_id"]
    return (trips.groupBy("rental_id").agg(F.max(F.struct(*order)).alias("line"))
            .select("rental_id", "line.*").select(*RENTAL_COLUMNS))


def curate_rentals(trips: DataFrame, stations: DataFrame, weather_raw: DataFrame, rain_raw: DataFrame,
                   site: str = "708", domain: str = "SREW") -> DataFrame:
    """Each rental of the usable ``trips`` once, with its districts and weather.

    The weather is that of the latest report of ``site`` at or before the start, whatever
    its age, and the rain that of the latest period begun by then. A measure that the
    report lacks stays null. Unknown stations and missing weather remove no rental.
    """
    rentals = latest_rental_lines(trips)
    weather = weather_latest_version(for_site(weather_raw, site)).select(
        F.col("ob_time").alias("start_ts"), "air_temperature", "wind_speed")
    rain = rain_latest_version(for_site(rain_raw, site), domain).select(F.col("ob_time").alias("start_ts"), "prcp_amt")
    starts = keep_small(trips.select("start_ts").distinct())
    at_start = (latest_before(starts, weather, "start_ts").withColumnRenamed("found", "weather")
                .join(latest_before(starts, rain, "start_ts").withColumnRenamed("found", "rain"), "start_ts"))
    out = rentals.join(keep_small(at_start), "start_ts", "left")
    for side in ("start", "end"):
        district = station_districts(stations).select(F.col("station_id").alias(f"{side}_station_id"),
                                                      F.col("district").alias(f"{side}_district"))
        out = out.join(district, f"{side}_station_id", "left")
    return out.select(*RENTAL_COLUMNS, "start_district", "end_district",
                      F.col("weather.start_ts").alias("weather_time"), "weather.air_temperature", "weather.wind_speed",
                      F.col("rain.start_ts").alias("rain_time"), "rain.prcp_amt")
