"""One site's hourly weather with its gaps filled from the nearest site that reported."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockflow.functions.columns import (
    haversine_m,
    parse_report_time,
    period_start,
    to_number,
    trimmed,
)
from dockflow.operators.geo import site_positions
from dockflow.operators.weather import for_domain
from dockflow.operators.weather_stats import report_version

#: The measures that are filled, each with the column that names the site it came from.
FILLED = {"air_temperature": "temperature_site", "wind_speed": "wind_site", "prcp_amt": "rain_site"}


def _measures(weather_raw: DataFrame, rain_raw: DataFrame, domain: str) -> DataFrame:
    """Weather and rain lines on the hour in one shape; each leaves the other's measures null."""
    def lines(raw: DataFrame, hour: Column, values: dict[str, Column]) -> DataFrame:
        return raw.select(trimmed("src_id").alias("src_id"), hour.alias("hour"), report_version().alias("version"),
                          *[values.get(m, F.lit(None)).cast("double").alias(m) for m in FILLED])

    weather = lines(weather_raw, parse_report_time("ob_time"),
                    {"air_temperature": to_number("air_temperature"), "wind_speed": to_number("wind_speed", "int")})
    rain = lines(for_domain(rain_raw, domain), period_start("ob_end_time"), {"prcp_amt": to_number("prcp_amt")})
    return weather.unionByName(rain).where(F.col("src_id").isNotNull() & (F.minute("hour") == 0))


def site_hours(weather_raw: DataFrame, rain_raw: DataFrame, domain: str = "SREW") -> DataFrame:
    """Each site's value of each measure per hour: of its highest version that has one.

    Several values of that version are averaged. Hours in which a site reported nothing
    readable keep their row.
    """
    by_version = _measures(weather_raw, rain_raw, domain).groupBy("src_id", "hour", "version").agg(
        *[F.avg(m).alias(m) for m in FILLED])
    return by_version.groupBy("src_id", "hour").agg(
        *[F.max_by(m, F.when(F.col(m).isNotNull(), F.col("version"))).alias(m) for m in FILLED])


def distances_from(sites: DataFrame, site: str) -> DataFrame:
    """Metres from ``site`` to every site with a position, as ``(site_number, distance_m)``."""
    positions = site_positions(sites)
    here = positions.where(F.col("src_id") == int(site)).agg(
        F.struct(F.first("lat").alias("lat"), F.first("lng").alias("lng"))).scalar()
    return positions.select(F.col("src_id").alias("site_number"), haversine_m(
        here.getField("lat"), here.getField("lng"), "lat", "lng").alias("distance_m"))


def weather_gaps_filled(weather_raw: DataFrame, rain_raw: DataFrame, sites: DataFrame,
                        site: str = "708", domain: str = "SREW") -> DataFrame:
    """One row per hour with any report: the site's measures, or those of the nearest site.

    Each measure is filled on its own, with the value as reported and the site it came
    from; both are null where no site with a position has one. Equally near sites are
    taken in the order of their ``src_id`` text. Every site is compared only within the
    hour, by one grouped minimum that Spark starts before the shuffle.
    """
    distances = distances_from(sites, site)
    reported = site_hours(weather_raw, rain_raw, domain)
    near = reported.join(distances, reported["src_id"].try_cast("int") == distances["site_number"], "left")
    rank = F.when(F.col("src_id") == site, F.lit(-1.0)).otherwise(F.col("distance_m"))
    ranked = near.withColumn("rank", rank)

    def nearest(measure: str) -> Column:
        usable = F.col("rank").isNotNull() & F.col(measure).isNotNull()
        return F.min(F.when(usable, F.struct("rank", "src_id", F.col(measure).alias("value")))).alias(measure)

    best = ranked.groupBy("hour").agg(*[nearest(m) for m in FILLED])
    return best.select("hour", *[c for m, source in FILLED.items()
                                 for c in (F.col(f"{m}.value").alias(m), F.col(f"{m}.src_id").alias(source))])
