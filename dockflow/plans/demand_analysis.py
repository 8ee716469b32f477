"""Trips joined with weather: hourly demand, weather effects and unusual days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dockflow.operators import demand
from dockflow.plans.reference_sql import PARSED, RAIN, WEATHER
from dockflow.plans.trip_tables import parsed_trips
from dockflow.plans.weather_analysis import _LATEST
from dockflow.sources.tables import Tables


def hourly_demand_weather(spark: SparkSession, root: str) -> DataFrame:
    """Network departures per hour next to the weather and rain of site 708."""
    t = Tables(spark, root)
    return demand.hourly_demand_weather(parsed_trips(spark, root), t.weather_reports,
                                        t.rain_reports)


_HOURLY = PARSED + "," + WEATHER + "," + RAIN + """,
dem AS (SELECT date_trunc('hour', start_ts) AS hour, count(*) AS departures FROM parsed
        WHERE start_ts IS NOT NULL GROUP BY ALL),
w AS (SELECT ob_time AS hour, avg(air_temperature) AS temp, avg(wind_speed) AS wind_speed
      FROM weather_c WHERE src_id = '708' AND ob_time IS NOT NULL GROUP BY ALL),
r AS (SELECT ob_time AS hour, avg(prcp_amt) AS prcp_amt FROM rain_c
      WHERE src_id = '708' AND met_doma = 'SREW' AND ob_time IS NOT NULL GROUP BY ALL),
hd AS (SELECT dem.hour, dem.departures, w.temp, w.wind_speed, r.prcp_amt
       FROM dem LEFT JOIN w USING (hour) LEFT JOIN r USING (hour))"""

HOURLY_DEMAND_WEATHER_SQL = _HOURLY + "\nSELECT * FROM hd"


def rain_effect_on_demand(spark: SparkSession, root: str) -> DataFrame:
    """Average hourly departures in wet and dry hours, per hour of the day."""
    return demand.rain_effect_on_demand(hourly_demand_weather(spark, root))


RAIN_EFFECT_ON_DEMAND_SQL = _HOURLY + """
SELECT CAST(hour(hour) AS INTEGER) AS hour_of_day, prcp_amt > 0 AS wet, count(*) AS hours,
       avg(departures) AS avg_departures
FROM hd WHERE prcp_amt IS NOT NULL GROUP BY ALL"""


def temperature_band_demand(spark: SparkSession, root: str) -> DataFrame:
    """Average hourly departures by five-degree temperature band."""
    return demand.temperature_band_demand(hourly_demand_weather(spark, root))


TEMPERATURE_BAND_DEMAND_SQL = _HOURLY + """
SELECT CAST(floor(temp / 5) * 5 AS INTEGER) AS band_low, count(*) AS hours,
       avg(departures) AS avg_departures
FROM hd WHERE temp IS NOT NULL GROUP BY ALL"""


def demand_temperature_correlation(spark: SparkSession, root: str) -> DataFrame:
    """How strongly each station's daily departures follow the daily mean temperature."""
    t = Tables(spark, root)
    return demand.demand_temperature_correlation(parsed_trips(spark, root), t.weather_reports)


DEMAND_TEMPERATURE_CORRELATION_SQL = _LATEST + "," + PARSED.replace("WITH ", "", 1) + """,
temps AS (SELECT date, mean_temp AS y FROM daily_w WHERE src_id = '708' AND mean_temp IS NOT NULL),
deps AS (SELECT start_station_id AS station_id, CAST(start_ts AS DATE) AS date, count(*) AS x
         FROM parsed WHERE start_station_id IS NOT NULL AND start_ts IS NOT NULL GROUP BY ALL),
st AS (SELECT DISTINCT station_id FROM deps),
pairs AS (SELECT st.station_id, temps.y, coalesce(deps.x, 0) AS x
          FROM st CROSS JOIN temps
          LEFT JOIN deps ON deps.station_id = st.station_id AND deps.date = temps.date),
agg AS (SELECT station_id, count(*) AS n, corr(x, y) AS r, var_pop(x) AS vx, var_pop(y) AS vy
        FROM pairs GROUP BY station_id)
SELECT st.station_id, coalesce(agg.n, 0) AS days,
       CASE WHEN agg.n >= 3 AND agg.vx > 0 AND agg.vy > 0 THEN agg.r END AS r
FROM st LEFT JOIN agg USING (station_id)"""


def activity_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Station days with unusually many departures for that station."""
    return demand.activity_anomalies(parsed_trips(spark, root))


ACTIVITY_ANOMALIES_SQL = PARSED + """,
items AS (SELECT CAST(start_ts AS DATE) AS date FROM parsed
          WHERE start_station_id IS NOT NULL AND start_ts IS NOT NULL
          UNION ALL SELECT CAST(end_ts AS DATE) FROM parsed
          WHERE end_station_id IS NOT NULL AND end_ts IS NOT NULL),
span AS (SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
         FROM items),
deps AS (SELECT start_station_id AS station_id, CAST(start_ts AS DATE) AS date, count(*) AS x
         FROM parsed WHERE start_station_id IS NOT NULL AND start_ts IS NOT NULL GROUP BY ALL),
st AS (SELECT DISTINCT station_id FROM deps),
grid AS (SELECT st.station_id, span.date, coalesce(deps.x, 0) AS x FROM st CROSS JOIN span
         LEFT JOIN deps ON deps.station_id = st.station_id AND deps.date = span.date),
stats AS (SELECT station_id, avg(x) AS mean, stddev_pop(x) AS sd FROM grid GROUP BY ALL)
SELECT g.station_id, g.date, g.x AS departures, s.mean, (g.x - s.mean) / s.sd AS z
FROM grid g JOIN stats s USING (station_id)
WHERE s.sd > 0 AND (g.x - s.mean) / s.sd > 3"""
