"""The modelling table of demand: every station in every hour, idle hours included."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockflow.functions.columns import micros_to_time, wall_micros
from dockflow.operators.demand import hourly_rain, hourly_weather_means
from dockflow.session import keep_small

_DAY_HOURS, _WEEK_HOURS = 24, 168


def _later(hours: int) -> Column:
    return F.col("hour") + F.make_dt_interval(F.lit(0), F.lit(hours))


def station_hour_counts(trips: DataFrame) -> DataFrame:
    """Departures and arrivals per station and hour, and the hour's earliest departure.

    Ends without a time are skipped; those without a station count for none but keep a row.
    """
    ends = F.array(*[F.struct(F.col(f"{side}_station_id").alias("station_id"), F.col(f"{side}_ts").alias("ts"),
                              F.lit(side == "start").alias("leaves")) for side in ("start", "end")])
    hour = micros_to_time(wall_micros("ts"), 60)
    return (trips.select(F.inline(ends)).where(F.col("ts").isNotNull()).groupBy("station_id", hour.alias("hour"))
            .agg(F.count_if("leaves").alias("departures"), F.count_if(~F.col("leaves")).alias("arrivals"),
                 F.min(F.when(F.col("leaves"), F.col("ts"))).alias("first_start")))


def station_hour_features(trips: DataFrame, stations: DataFrame, weather_raw: DataFrame, rain_raw: DataFrame,
                          site: str = "708", domain: str = "SREW") -> DataFrame:
    """One row per listed station and hour in which ``site`` has a weather report.

    Columns: the hour's departures and arrivals, the station's departures one day and one
    week earlier (null where that hour ended before the first trip of all), and the means of
    the site's temperature, wind speed and rain. The trips are counted once; each count then
    stands for its own hour and for those a day and a week later, so that one shuffle brings
    all columns together with the grid of stations and hours.
    """
    counts = keep_small(station_hour_counts(trips))
    first_start = counts.agg(F.min("first_start")).scalar()
    hours = keep_small(hourly_weather_means(weather_raw, site).where(F.minute("hour") == 0)
                       .join(hourly_rain(rain_raw, site, domain), "hour", "left"))
    ids = stations.where(F.col("id").isNotNull()).agg(F.collect_set("id")).scalar()
    zero = F.lit(0).cast("long")
    names = ["departures", "arrivals", "departures_day_before", "departures_week_before"]
    grid = hours.select(F.explode(ids).alias("station_id"), "hour", *[zero.alias(c) for c in names],
                        F.lit(True).alias("listed"))

    def item(hour: Column, **values: Column) -> Column:
        return F.struct("station_id", hour.alias("hour"), *[values.get(c, zero).alias(c) for c in names],
                        F.lit(False).alias("listed"))

    leaving = F.col("departures")
    items = counts.where(F.col("station_id").isNotNull()).select(F.inline(F.array(
        item(F.col("hour"), departures=leaving, arrivals=F.col("arrivals")),
        item(_later(_DAY_HOURS), departures_day_before=leaving),
        item(_later(_WEEK_HOURS), departures_week_before=leaving))))
    rows = (grid.unionByName(items).groupBy("station_id", "hour")
            .agg(*[F.sum(c).alias(c) for c in names], F.bool_or("listed").alias("listed")).where("listed"))

    def known(column: str, hours_back: int) -> Column:
        over = _later(1 - hours_back) <= first_start
        return F.when(~F.coalesce(over, F.lit(False)), F.col(column)).alias(column)

    return rows.join(hours, "hour").select(
        "station_id", "hour", "departures", "arrivals", known("departures_day_before", _DAY_HOURS),
        known("departures_week_before", _WEEK_HOURS), "temp", "wind_speed", "prcp_amt")
