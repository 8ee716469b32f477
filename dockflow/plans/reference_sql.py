"""Shared DuckDB building blocks for the independent SQL statements of the queries.

``PARSED`` starts a ``WITH`` clause whose last relation, ``parsed``, holds the
journeys read exactly as :func:`dockflow.operators.trips.prepare_trips` reads
them. Statements append further relations and a final ``SELECT``.
"""

_TRIP_RE = "[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}(:[0-9]{2})?"
_REPORT_RE = "[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}(:[0-9]{2})?"


def trip_time(col: str) -> str:
    t = f"trim({col})"
    return (f"CASE WHEN regexp_full_match({t}, '{_TRIP_RE}') THEN date_trunc('minute', "
            f"coalesce(try_strptime({t}, '%d/%m/%Y %H:%M:%S'), "
            f"try_strptime({t}, '%d/%m/%Y %H:%M'))) END")


def report_time(col: str) -> str:
    t = f"trim({col})"
    return (f"CASE WHEN regexp_full_match({t}, '{_REPORT_RE}') THEN date_trunc('minute', "
            f"coalesce(try_strptime({t}, '%Y-%m-%d %H:%M:%S'), "
            f"try_strptime({t}, '%Y-%m-%d %H:%M'))) END")


def station_id(col: str) -> str:
    return f"CASE WHEN regexp_full_match(trim({col}), '[0-9]+') THEN TRY_CAST(trim({col}) AS BIGINT) END"


def bucket(col: str) -> str:
    return f"({col} - to_minutes(CAST(minute({col}) % 10 AS BIGINT)))"


def number(col: str) -> str:
    return f"TRY_CAST(trim({col}) AS DOUBLE)"


def whole(col: str) -> str:
    return f"CAST(trunc(TRY_CAST(trim({col}) AS DOUBLE)) AS INTEGER)"


def parsed(extra: str = "") -> str:
    """The ``WITH`` clause ending in ``parsed``; ``extra`` adds raw columns to it."""
    return f"""
WITH _p0 AS (
  SELECT *, {trip_time('start_date')} AS _s, {trip_time('end_date')} AS _e FROM journeys
), parsed AS (
  SELECT rental_id, duration AS duration_s, bike_id,
         _s AS start_ts, _e AS end_ts,
         {station_id('start_station_id')} AS start_station_id,
         {station_id('end_station_id')} AS end_station_id,
         start_station_name, end_station_name,
         {bucket('_s')} AS start_bucket, {bucket('_e')} AS end_bucket,
         extract_file{extra}
  FROM _p0
)"""


PARSED = parsed()

WEATHER = f"""
weather_c AS (
  SELECT trim(src_id) AS src_id, trim(id_type) AS id_t, trim(met_domain_name) AS met_doma,
         regexp_replace(trim(id), '^0+', '') AS id,
         {report_time('ob_time')} AS ob_time,
         {number('air_temperature')} AS air_temperature,
         {whole('wind_speed')} AS wind_speed,
         {whole('wind_direction')} AS wind_direction
  FROM weather_reports
)"""

RAIN = f"""
rain_c AS (
  SELECT trim(src_id) AS src_id, trim(id_type) AS id_t, trim(met_domain_name) AS met_doma,
         regexp_replace(trim(id), '^0+', '') AS id,
         {report_time('ob_end_time')} - INTERVAL 1 HOUR AS ob_time,
         {number('prcp_amt')} AS prcp_amt,
         {number('prcp_dur')} AS prcp_dur
  FROM rain_reports
)"""

# Both trip ends of a station-level count in the outer-join form: departures and
# arrivals counted apart and matched on equal, non-null keys.
MERGED = """
dep AS (SELECT start_station_id AS station_id, start_bucket AS time, count(*) AS c
        FROM parsed GROUP BY ALL),
arr AS (SELECT end_station_id AS station_id, end_bucket AS time, count(*) AS c
        FROM parsed GROUP BY ALL),
merged AS (
  SELECT coalesce(dep.station_id, arr.station_id) AS station_id,
         coalesce(dep.time, arr.time) AS time,
         CAST(coalesce(dep.c, 0) AS BIGINT) AS start_count,
         CAST(coalesce(arr.c, 0) AS BIGINT) AS end_count
  FROM dep FULL OUTER JOIN arr ON dep.station_id = arr.station_id AND dep.time = arr.time
)"""
