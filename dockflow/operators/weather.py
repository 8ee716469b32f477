"""Weather-site lookup and cleaning and matching of hourly weather and rain reports.

Raw report fields are padded text. Cleaning trims them, reads times to the minute
and measures as numbers (blank or junk gives null) and strips leading zeros from
identifiers. Rain totals are stamped at the end of their hour; they are moved to
the hour's start so that weather at 09:00 pairs with rain from 09:00 to 10:00.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockflow.functions.columns import (
    calendar_parts,
    parse_report_time,
    period_start,
    strip_leading_zeros,
    to_number,
    trimmed,
)

SITE_SUMMARY_COLUMNS = ["src_id", "src_name", "id_t", "id", "met_doma", "loc_",
                        "high_prcn_lat", "high_prcn_lon", "elevation"]

HOURLY_COLUMNS = ["ob_time", "air_temperature", "wind_speed", "wind_direction",
                  "prcp_amt", "prcp_dur", "year", "month", "day"]


def sites_named(sites: DataFrame, name: str) -> DataFrame:
    """Sites whose name equals ``name`` exactly (case and blanks matter)."""
    return sites.where(F.col("src_name") == F.lit(name))


def site_summary(sites: DataFrame) -> DataFrame:
    """The nine identity and location columns of the site list."""
    return sites.select(*SITE_SUMMARY_COLUMNS)


def sorted_sites(sites: DataFrame) -> DataFrame:
    """Sites ordered by site number, then identifier text, then identifier type."""
    return sites.orderBy(F.col("src_id").asc_nulls_first(), F.col("id").asc_nulls_first(),
                         F.col("id_t").asc_nulls_first())


def _site_match(site: str) -> Column:
    # The containment test is a pushable pre-filter (string predicates reach the
    # Parquet and CSV readers); the trimmed equality is the exact rule.
    return F.col("src_id").contains(site) & (trimmed("src_id") == F.lit(site))


def for_site(reports: DataFrame, src_id: str) -> DataFrame:
    """Reports of one site: trimmed ``src_id`` equals ``src_id`` (any padding)."""
    return reports.where(_site_match(str(src_id)))


def for_domain(rain: DataFrame, domain: str) -> DataFrame:
    """Rain reports whose trimmed domain equals ``domain`` exactly (case matters)."""
    return rain.where(F.col("met_domain_name").contains(domain)
                      & (trimmed("met_domain_name") == F.lit(domain)))


def weather_fields() -> list[Column]:
    """Typed identifiers, observation time and three measures of a raw weather line."""
    return [
        trimmed("src_id").alias("src_id"),
        trimmed("id_type").alias("id_t"),
        trimmed("met_domain_name").alias("met_doma"),
        strip_leading_zeros("id").alias("id"),
        parse_report_time("ob_time").alias("ob_time"),
        to_number("air_temperature").alias("air_temperature"),
        to_number("wind_speed", "int").alias("wind_speed"),
        to_number("wind_direction", "int").alias("wind_direction"),
    ]


def clean_weather(raw: DataFrame) -> DataFrame:
    """Typed identifiers, observation time and three measures of weather lines."""
    return raw.select(*weather_fields())


def clean_rain(raw: DataFrame) -> DataFrame:
    """Typed identifiers, period start and amounts of rain lines."""
    return raw.select(
        trimmed("src_id").alias("src_id"),
        trimmed("id_type").alias("id_t"),
        trimmed("met_domain_name").alias("met_doma"),
        strip_leading_zeros("id").alias("id"),
        period_start("ob_end_time").alias("ob_time"),
        to_number("prcp_amt").alias("prcp_amt"),
        to_number("prcp_dur").alias("prcp_dur"),
    )


def weather_for_site(weather_raw: DataFrame, site: str = "708") -> DataFrame:
    """One site's cleaned weather lines; repeats and versions stay."""
    return clean_weather(for_site(weather_raw, site))


def rain_for_site(rain_raw: DataFrame, site: str = "708", domain: str = "SREW") -> DataFrame:
    """One site's cleaned rain lines in one reporting domain; repeats stay."""
    return clean_rain(for_domain(for_site(rain_raw, site), domain))


def align_weather_rain(weather: DataFrame, rain: DataFrame, keep_site: bool = False) -> DataFrame:
    """Pair cleaned weather and rain rows of the same site and hour.

    Inner equi-join on ``(src_id, ob_time)``: null times never pair and every
    weather row pairs with every rain row of its hour (m x n rows), because
    versions and repeats are reported as they are. The join shuffles both sides
    on the site and hour, so one busy site still spreads over many tasks.
    """
    w = weather.select("src_id", "ob_time", "air_temperature", "wind_speed", "wind_direction")
    r = rain.select("src_id", "ob_time", "prcp_amt", "prcp_dur")
    joined = calendar_parts(w.join(r, ["src_id", "ob_time"], "inner"), "ob_time")
    cols = (["src_id"] if keep_site else []) + HOURLY_COLUMNS
    return joined.select(*cols)


def hourly_weather(weather_raw: DataFrame, rain_raw: DataFrame, site: str = "708",
                   domain: str = "SREW") -> DataFrame:
    """Hourly weather of one site matched with that hour's rain total."""
    return align_weather_rain(weather_for_site(weather_raw, site),
                              rain_for_site(rain_raw, site, domain))


def hourly_weather_all_sites(weather_raw: DataFrame, rain_raw: DataFrame,
                             domain: str = "SREW") -> DataFrame:
    """The hourly weather table for every site at once, with the site as a column."""
    return align_weather_rain(clean_weather(weather_raw),
                              clean_rain(for_domain(rain_raw, domain)), keep_site=True)
