"""Data-quality queries over the trip lines and the station list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dockflow.operators import quality as q
from dockflow.plans.reference_sql import PARSED, parsed
from dockflow.plans.trip_tables import parsed_trips
from dockflow.session import scratch_path
from dockflow.sinks.writers import append_table
from dockflow.sources.tables import Tables


def journeys_validated(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    """Parsed valid trips; unusable lines go to ``quarantine`` with raw columns and a reason.

    Without a quarantine location the lines are written below the session's
    checkpoint folder. Valid and quarantined rows add up to the input rows.
    """
    annotated = q.annotate_journeys(Tables(spark, root).journeys)
    target = quarantine or scratch_path(spark, "journeys_quarantine")
    append_table(q.quarantined_journeys(annotated), target)
    return q.valid_journeys(annotated)


JOURNEYS_VALIDATED_SQL = parsed(
    ", end_date AS _raw_end_date, end_station_id AS _raw_end_station") + """
SELECT * EXCLUDE (_raw_end_date, _raw_end_station) FROM parsed
WHERE start_ts IS NOT NULL AND start_station_id IS NOT NULL
  AND NOT (_raw_end_date IS NOT NULL AND end_ts IS NULL)
  AND NOT (_raw_end_station IS NOT NULL AND end_station_id IS NULL)
  AND NOT coalesce(duration_s < 0, false)"""


def journeys_deduplicated(spark: SparkSession, root: str) -> DataFrame:
    """One row per distinct export line, naming the first file it came in."""
    return q.deduplicate_journeys(Tables(spark, root).journeys)


JOURNEYS_DEDUPLICATED_SQL = """
SELECT rental_id, duration, bike_id, end_date, end_station_id, end_station_name, start_date,
       start_station_id, start_station_name, min(extract_file) AS extract_file
FROM journeys GROUP BY ALL"""


def late_journeys(spark: SparkSession, root: str) -> DataFrame:
    """Trip lines delivered more than a week after the trip ended."""
    return q.late_journeys(parsed_trips(spark, root))


LATE_JOURNEYS_SQL = PARSED + """,
fe AS (SELECT extract_file, max(end_ts) AS file_end FROM parsed GROUP BY ALL)
SELECT p.rental_id, p.extract_file, p.end_ts, fe.file_end,
       date_diff('minute', p.end_ts, fe.file_end) AS lag_minutes
FROM parsed p JOIN fe USING (extract_file)
WHERE p.end_ts IS NOT NULL AND p.end_ts < fe.file_end - INTERVAL 7 DAY"""


def unknown_station_trips(spark: SparkSession, root: str) -> DataFrame:
    """Station ids used by trips but missing from the docking-station list."""
    return q.unknown_station_trips(parsed_trips(spark, root), Tables(spark, root).docks)


UNKNOWN_STATION_TRIPS_SQL = PARSED + """,
ends AS (SELECT start_station_id AS station_id, start_ts AS ts FROM parsed
         UNION ALL SELECT end_station_id, end_ts FROM parsed)
SELECT station_id, count(*) AS trip_ends, min(ts) AS first_seen, max(ts) AS last_seen
FROM ends WHERE station_id IS NOT NULL AND station_id NOT IN (SELECT id FROM docks)
GROUP BY station_id"""


def docks_validated(spark: SparkSession, root: str) -> DataFrame:
    """Station ids whose list entries are repeated, conflicting or incomplete."""
    return q.docks_validated(Tables(spark, root).docks)


DOCKS_VALIDATED_SQL = """
SELECT id, count(*) AS row_count,
       count(DISTINCT (id, district, location, lat, lng)) AS distinct_rows,
       bool_or(district IS NULL) AS null_district,
       bool_or(lat IS NULL OR lng IS NULL) AS null_coords,
       max(lat) - min(lat) AS lat_spread, max(lng) - min(lng) AS lng_spread
FROM docks GROUP BY id
HAVING count(*) > 1 OR bool_or(district IS NULL) OR bool_or(lat IS NULL OR lng IS NULL)"""


def station_name_history(spark: SparkSession, root: str) -> DataFrame:
    """Every name a station id was exported under, with period and frequency."""
    return q.station_name_history(parsed_trips(spark, root))


STATION_NAME_HISTORY_SQL = PARSED + """,
ends AS (SELECT start_station_id AS station_id, trim(start_station_name) AS name,
                start_ts AS ts FROM parsed
         UNION ALL SELECT end_station_id, trim(end_station_name), end_ts FROM parsed)
SELECT station_id, name, count(*) AS uses, min(ts) AS first_seen, max(ts) AS last_seen
FROM ends WHERE station_id IS NOT NULL AND name IS NOT NULL GROUP BY ALL"""


def duration_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Trips whose stated duration disagrees with their start and end times."""
    return q.duration_consistency(parsed_trips(spark, root))


DURATION_CONSISTENCY_SQL = PARSED + """,
t AS (SELECT rental_id, extract_file, duration_s, date_diff('second', start_ts, end_ts) AS span_s
      FROM parsed WHERE duration_s IS NOT NULL AND start_ts IS NOT NULL AND end_ts IS NOT NULL)
SELECT *, CASE WHEN duration_s < 0 THEN 'negative' ELSE 'mismatch' END AS issue FROM t
WHERE duration_s < 0 OR abs(duration_s - span_s) > 120"""
