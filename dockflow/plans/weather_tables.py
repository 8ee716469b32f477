"""The weather job's tables: site lookup, cleaned reports and hourly weather."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dockflow.operators import weather as wx
from dockflow.plans.reference_sql import RAIN, WEATHER
from dockflow.sources.tables import Tables
from dockflow.sources.views import global_view


def named_site_summary(spark: SparkSession, root: str, name: str = "HEATHROW") -> DataFrame:
    """Sites called ``name`` with their identifiers and position, by site number.

    The lookup is shared with other sessions as ``global_temp.<name lower-case>``.
    """
    found = wx.site_summary(wx.sites_named(Tables(spark, root).weather_sites, name))
    shared = global_view(found, f"site_{name.lower()}")
    return wx.sorted_sites(shared)


NAMED_SITE_SUMMARY_SQL = """
SELECT src_id, src_name, id_t, id, met_doma, loc_, high_prcn_lat, high_prcn_lon, elevation
FROM weather_sites WHERE src_name = 'HEATHROW'
ORDER BY src_id NULLS FIRST, id NULLS FIRST, id_t NULLS FIRST"""


def weather_clean(spark: SparkSession, root: str, site: str = "708") -> DataFrame:
    """One site's weather lines cut to typed identifiers, time and three measures."""
    return wx.weather_for_site(Tables(spark, root).weather_reports, site)


WEATHER_CLEAN_SQL = "WITH" + WEATHER + "\nSELECT * FROM weather_c WHERE src_id = '708'"


def rain_clean(spark: SparkSession, root: str, site: str = "708", domain: str = "SREW") -> DataFrame:
    """One site's rain lines in one domain, cut to identifiers, period start and amounts."""
    return wx.rain_for_site(Tables(spark, root).rain_reports, site, domain)


RAIN_CLEAN_SQL = "WITH" + RAIN + """
SELECT * FROM rain_c WHERE src_id = '708' AND met_doma = 'SREW'"""


def hourly_weather(spark: SparkSession, root: str, site: str = "708", domain: str = "SREW") -> DataFrame:
    """The second output table: one site's hourly weather with the hour's rain."""
    t = Tables(spark, root)
    return wx.hourly_weather(t.weather_reports, t.rain_reports, site, domain)


_HOURLY_BODY = """
SELECT {site_col}w.ob_time, w.air_temperature, w.wind_speed, w.wind_direction, r.prcp_amt,
       r.prcp_dur, CAST(year(w.ob_time) AS INTEGER) AS year,
       CAST(month(w.ob_time) AS INTEGER) AS month, CAST(day(w.ob_time) AS INTEGER) AS day
FROM weather_c w JOIN rain_c r ON w.src_id = r.src_id AND w.ob_time = r.ob_time
WHERE r.met_doma = 'SREW' {site_filter}"""

HOURLY_WEATHER_SQL = "WITH" + WEATHER + "," + RAIN + _HOURLY_BODY.format(
    site_col="", site_filter="AND w.src_id = '708'")


def hourly_weather_all_sites(spark: SparkSession, root: str, domain: str = "SREW") -> DataFrame:
    """Hourly weather and rain for every site at once, with the site as a column."""
    t = Tables(spark, root)
    return wx.hourly_weather_all_sites(t.weather_reports, t.rain_reports, domain)


HOURLY_WEATHER_ALL_SITES_SQL = "WITH" + WEATHER + "," + RAIN + _HOURLY_BODY.format(
    site_col="w.src_id, ", site_filter="")


def site_lookup_job(spark: SparkSession, sites_path: str, name: str = "HEATHROW") -> DataFrame:
    """Read the tab-separated site list and share the sites called ``name`` with every
    session as ``global_temp.site_<name>``, sorted by site number."""
    from dockflow.sources.readers import read_sites
    found = wx.site_summary(wx.sites_named(read_sites(spark, sites_path), name))
    return wx.sorted_sites(global_view(found, f"site_{name.lower()}"))


def hourly_weather_all_sites_job(spark: SparkSession, weather_glob: str, rain_glob: str,
                                 output: str, domain: str = "SREW",
                                 mode: str = "append") -> DataFrame:
    """Hourly weather of every site from report files, written by year and month."""
    from dockflow.sinks.writers import write_monthly
    from dockflow.sources.readers import read_rain, read_weather
    hourly = wx.hourly_weather_all_sites(read_weather(spark, weather_glob),
                                         read_rain(spark, rain_glob), domain)
    write_monthly(hourly, output, mode)
    return hourly
