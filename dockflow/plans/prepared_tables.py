"""Repaired, completed and joined tables that are ready for analysis and modelling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dockflow.functions.columns import calendar_parts
from dockflow.operators import curated, features, file_audit, repairs, weather_gaps
from dockflow.operators.quality import annotate_journeys, valid_journeys
from dockflow.plans.reference_sql import PARSED, RAIN, WEATHER, number, parsed, report_time, whole
from dockflow.plans.trip_tables import parsed_trips
from dockflow.plans.weather_analysis import _LATEST
from dockflow.session import scratch_path
from dockflow.sinks.writers import DAILY, write_daily, write_monthly
from dockflow.sources.tables import Tables


def weather_gaps_filled(spark: SparkSession, root: str, output: str | None = None, site: str = "708",
                        domain: str = "SREW") -> DataFrame:
    """One site's hourly weather, its gaps filled from the nearest site that reported.

    Written by year and month to ``output`` (by default below the checkpoint folder).
    """
    t = Tables(spark, root)
    filled = weather_gaps.weather_gaps_filled(t.weather_reports, t.rain_reports, t.weather_sites, site, domain)
    target = output or scratch_path(spark, "weather_gaps_filled")
    write_monthly(calendar_parts(filled, "hour").drop("day"), target, "overwrite")
    return spark.read.parquet(target).select(*filled.columns)


WEATHER_GAPS_FILLED_SQL = f"""
WITH lines AS (
  SELECT trim(src_id) AS src_id, {report_time('ob_time')} AS hour,
         coalesce(TRY_CAST(trim(version_num) AS INTEGER), -1) AS version,
         {number('air_temperature')} AS t, CAST({whole('wind_speed')} AS DOUBLE) AS w, NULL::DOUBLE AS p
  FROM weather_reports
  UNION ALL
  SELECT trim(src_id), {report_time('ob_end_time')} - INTERVAL 1 HOUR,
         coalesce(TRY_CAST(trim(version_num) AS INTEGER), -1), NULL, NULL, {number('prcp_amt')}
  FROM rain_reports WHERE trim(met_domain_name) = 'SREW'),
usable AS (SELECT * FROM lines WHERE src_id IS NOT NULL AND minute(hour) = 0),
measured AS (SELECT src_id, hour, version, 't' AS m, t AS x FROM usable WHERE t IS NOT NULL
             UNION ALL SELECT src_id, hour, version, 'w', w FROM usable WHERE w IS NOT NULL
             UNION ALL SELECT src_id, hour, version, 'p', p FROM usable WHERE p IS NOT NULL),
latest AS (SELECT src_id, hour, m, avg(x) AS x
           FROM (SELECT *, max(version) OVER (PARTITION BY src_id, hour, m) AS top FROM measured)
           WHERE version = top GROUP BY ALL),
places AS (SELECT src_id AS site, avg(high_prcn_lat) AS lat, avg(high_prcn_lon) AS lng FROM weather_sites
           WHERE high_prcn_lat IS NOT NULL AND high_prcn_lon IS NOT NULL GROUP BY ALL),
away AS (SELECT b.site, 2 * 6371000 * asin(least(1, sqrt(pow(sin(radians(b.lat - a.lat) / 2), 2)
           + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lng - a.lng) / 2), 2)))) AS d
         FROM places a, places b WHERE a.site = 708),
ranked AS (SELECT hour, m, x, src_id, row_number() OVER (
             PARTITION BY hour, m ORDER BY CASE WHEN src_id = '708' THEN -1 ELSE d END, src_id) AS r
           FROM latest LEFT JOIN away ON TRY_CAST(src_id AS INTEGER) = site
           WHERE src_id = '708' OR d IS NOT NULL),
best AS (SELECT * FROM ranked WHERE r = 1)
SELECT h.hour, t.x AS air_temperature, t.src_id AS temperature_site, w.x AS wind_speed,
       w.src_id AS wind_site, p.x AS prcp_amt, p.src_id AS rain_site
FROM (SELECT DISTINCT hour FROM usable) h
LEFT JOIN best t ON t.hour = h.hour AND t.m = 't'
LEFT JOIN best w ON w.hour = h.hour AND w.m = 'w'
LEFT JOIN best p ON p.hour = h.hour AND p.m = 'p'"""


def journeys_repaired(spark: SparkSession, root: str) -> DataFrame:
    """Trip lines with missing times, durations and station ids filled where possible."""
    return repairs.repair_journeys(parsed_trips(spark, root))


JOURNEYS_REPAIRED_SQL = PARSED + """,
p AS (SELECT *, nullif(lower(trim(start_station_name)), '') AS sn,
             nullif(lower(trim(end_station_name)), '') AS en FROM parsed),
ends AS (SELECT sn AS name, start_station_id AS id FROM p UNION ALL SELECT en, end_station_id FROM p),
names AS (SELECT name, min(id) AS id FROM ends WHERE name IS NOT NULL AND id IS NOT NULL
          GROUP BY name HAVING count(DISTINCT id) = 1),
fixed AS (
  SELECT p.*,
    CASE WHEN start_ts IS NULL AND duration_s >= 0
         THEN date_trunc('minute', end_ts - to_seconds(duration_s) + INTERVAL 30 SECOND) END AS f1,
    CASE WHEN end_ts IS NULL AND duration_s >= 0
         THEN date_trunc('minute', start_ts + to_seconds(duration_s) + INTERVAL 30 SECOND) END AS f2,
    CASE WHEN (duration_s IS NULL OR duration_s < 0) AND end_ts >= start_ts
         THEN date_diff('second', start_ts, end_ts) END AS f3,
    CASE WHEN start_station_id IS NULL THEN a.id END AS f4,
    CASE WHEN end_station_id IS NULL THEN b.id END AS f5
  FROM p LEFT JOIN names a ON a.name = sn LEFT JOIN names b ON b.name = en)
SELECT rental_id, bike_id, extract_file, coalesce(f1, start_ts) AS start_ts, coalesce(f2, end_ts) AS end_ts,
       coalesce(f3, duration_s) AS duration_s, coalesce(f4, start_station_id) AS start_station_id,
       coalesce(f5, end_station_id) AS end_station_id,
       concat_ws(',', CASE WHEN f1 IS NOT NULL THEN 'start_ts' END, CASE WHEN f2 IS NOT NULL THEN 'end_ts' END,
                 CASE WHEN f3 IS NOT NULL THEN 'duration_s' END,
                 CASE WHEN f4 IS NOT NULL THEN 'start_station_id' END,
                 CASE WHEN f5 IS NOT NULL THEN 'end_station_id' END) AS repairs
FROM fixed"""


def station_hour_features(spark: SparkSession, root: str, output: str | None = None, site: str = "708",
                          domain: str = "SREW") -> DataFrame:
    """Every docking station's demand in every hour with weather, next to earlier demand.

    Written by year and month to ``output`` (by default below the checkpoint folder).
    """
    t = Tables(spark, root)
    table = features.station_hour_features(parsed_trips(spark, root), t.docks, t.weather_reports, t.rain_reports,
                                           site, domain)
    target = output or scratch_path(spark, "station_hour_features")
    write_monthly(calendar_parts(table, "hour").drop("day"), target, "overwrite")
    return spark.read.parquet(target).select(*table.columns)


STATION_HOUR_FEATURES_SQL = PARSED + "," + WEATHER + "," + RAIN + """,
w AS (SELECT ob_time AS hour, avg(air_temperature) AS temp, avg(wind_speed) AS wind_speed
      FROM weather_c WHERE src_id = '708' AND minute(ob_time) = 0 GROUP BY ALL),
r AS (SELECT ob_time AS hour, avg(prcp_amt) AS prcp_amt FROM rain_c
      WHERE src_id = '708' AND met_doma = 'SREW' GROUP BY ALL),
dep AS (SELECT start_station_id AS s, date_trunc('hour', start_ts) AS h, count(*) AS n FROM parsed GROUP BY ALL),
arr AS (SELECT end_station_id AS s, date_trunc('hour', end_ts) AS h, count(*) AS n FROM parsed GROUP BY ALL),
f AS (SELECT min(start_ts) AS first_start FROM parsed)
SELECT d.id AS station_id, w.hour, coalesce(dep.n, 0) AS departures, coalesce(arr.n, 0) AS arrivals,
       CASE WHEN w.hour - INTERVAL 23 HOUR <= first_start THEN NULL ELSE coalesce(d1.n, 0) END AS departures_day_before,
       CASE WHEN w.hour - INTERVAL 167 HOUR <= first_start THEN NULL ELSE coalesce(d7.n, 0) END AS departures_week_before,
       w.temp, w.wind_speed, r.prcp_amt
FROM (SELECT DISTINCT id FROM docks WHERE id IS NOT NULL) d CROSS JOIN w CROSS JOIN f
LEFT JOIN r ON r.hour = w.hour
LEFT JOIN dep ON dep.s = d.id AND dep.h = w.hour
LEFT JOIN arr ON arr.s = d.id AND arr.h = w.hour
LEFT JOIN dep d1 ON d1.s = d.id AND d1.h = w.hour - INTERVAL 24 HOUR
LEFT JOIN dep d7 ON d7.s = d.id AND d7.h = w.hour - INTERVAL 168 HOUR"""


def export_file_audit(spark: SparkSession, root: str) -> DataFrame:
    """What each export file holds, how much of it is new, and what is unusable."""
    t = Tables(spark, root)
    return file_audit.export_file_audit(t.journeys, t.docks)


_REJECTED = """(start_ts IS NULL OR start_station_id IS NULL OR (_end_date IS NOT NULL AND end_ts IS NULL)
   OR (_end_station IS NOT NULL AND end_station_id IS NULL) OR coalesce(duration_s < 0, false))"""
_RAW_ENDS = parsed(", end_date AS _end_date, end_station_id AS _end_station")

EXPORT_FILE_AUDIT_SQL = _RAW_ENDS + f""",
firsts AS (SELECT rental_id, min(extract_file) AS first_file FROM journeys GROUP BY ALL),
rows AS (SELECT extract_file, count(*) AS n FROM (SELECT DISTINCT * FROM journeys) GROUP BY ALL),
held AS (SELECT extract_file, count(*) AS rentals, count(*) FILTER (WHERE extract_file > first_file) AS seen
         FROM (SELECT DISTINCT extract_file, rental_id FROM journeys WHERE rental_id IS NOT NULL)
         JOIN firsts USING (rental_id) GROUP BY ALL),
judged AS (SELECT extract_file, end_ts, {_REJECTED} AS bad,
             NOT (coalesce(start_station_id IN (SELECT id FROM docks), false)
                  OR coalesce(end_station_id IN (SELECT id FROM docks), false)) AS unplaced
           FROM parsed)
SELECT extract_file, count(*) AS lines, count(*) - any_value(rows.n) AS repeated_lines,
       any_value(rentals) AS rentals, any_value(seen) AS rentals_seen_before,
       count(*) FILTER (WHERE bad) AS bad_lines, count(*) FILTER (WHERE unplaced) AS unplaced_lines,
       min(end_ts) AS first_end, max(end_ts) AS last_end
FROM judged JOIN rows USING (extract_file) JOIN held USING (extract_file) GROUP BY extract_file"""


def rentals_curated(spark: SparkSession, root: str, output: str | None = None, site: str = "708",
                    domain: str = "SREW") -> DataFrame:
    """Each rental once, with both stations' districts and the weather at its start.

    Written by year, month and day of the start to ``output`` (by default below the
    checkpoint folder).
    """
    t = Tables(spark, root)
    trips = valid_journeys(annotate_journeys(t.journeys))
    rentals = curated.curate_rentals(trips, t.docks, t.weather_reports, t.rain_reports, site, domain)
    target = output or scratch_path(spark, "rentals_curated")
    write_daily(calendar_parts(rentals, "start_ts"), target, "overwrite")
    return spark.read.parquet(target).drop(*DAILY)


RENTALS_CURATED_SQL = _LATEST + "," + _RAW_ENDS.replace("WITH ", "", 1) + f""",
lines AS (SELECT *, row_number() OVER (PARTITION BY rental_id ORDER BY extract_file DESC, start_ts DESC,
            end_ts DESC NULLS LAST, duration_s DESC NULLS LAST, start_station_id DESC,
            end_station_id DESC NULLS LAST, bike_id DESC) AS r FROM parsed WHERE NOT {_REJECTED}),
one AS (SELECT rental_id, bike_id, start_ts, end_ts, duration_s, start_station_id, end_station_id FROM lines WHERE r = 1),
places AS (SELECT id, min(district) AS district FROM docks GROUP BY ALL),
w AS (SELECT ob_time AS weather_time, air_temperature, wind_speed FROM wl WHERE src_id = '708'),
p AS (SELECT ob_time AS rain_time, prcp_amt FROM rl WHERE src_id = '708')
SELECT one.*, a.district AS start_district, b.district AS end_district, weather_time, air_temperature,
       wind_speed, rain_time, prcp_amt
FROM one LEFT JOIN places a ON a.id = start_station_id LEFT JOIN places b ON b.id = end_station_id
ASOF LEFT JOIN w ON start_ts >= weather_time ASOF LEFT JOIN p ON start_ts >= rain_time"""
