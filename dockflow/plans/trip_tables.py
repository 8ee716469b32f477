"""The trip job's tables: parsed trips, counts, station activity and flows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.operators import stations as st
from dockflow.operators import trips as tr
from dockflow.plans.reference_sql import MERGED, PARSED
from dockflow.sources.tables import Tables
from dockflow.sources.views import global_view, session_view


def parsed_trips(spark: SparkSession, root: str) -> DataFrame:
    """Parsed journeys of the folder ``root`` (no view registered)."""
    return tr.prepare_trips(Tables(spark, root).journeys)


def parsed_journeys(spark: SparkSession, root: str) -> DataFrame:
    """Raw journey lines parsed into typed trips with ten-minute buckets.

    The result is also registered as the session view ``parsed_journeys``.
    """
    return session_view(parsed_trips(spark, root), "parsed_journeys")


PARSED_JOURNEYS_SQL = PARSED + "\nSELECT * FROM parsed"


def departure_counts(spark: SparkSession, root: str) -> DataFrame:
    """Trips leaving each station in each ten-minute bucket."""
    return tr.departure_counts(parsed_trips(spark, root))


DEPARTURE_COUNTS_SQL = PARSED + """
SELECT start_station_id AS station_id, start_bucket AS time, count(*) AS start_count
FROM parsed GROUP BY ALL"""


def arrival_counts(spark: SparkSession, root: str) -> DataFrame:
    """Trips reaching each station in each ten-minute bucket."""
    return tr.arrival_counts(parsed_trips(spark, root))


ARRIVAL_COUNTS_SQL = PARSED + """
SELECT end_station_id AS station_id, end_bucket AS time, count(*) AS end_count
FROM parsed GROUP BY ALL"""


def merged_station_counts(spark: SparkSession, root: str) -> DataFrame:
    """Departure and arrival counts side by side per station and bucket (one pass)."""
    return tr.station_counts(parsed_trips(spark, root))


MERGED_STATION_COUNTS_SQL = PARSED + "," + MERGED + "\nSELECT * FROM merged"


def station_activity(spark: SparkSession, root: str) -> DataFrame:
    """The main output table: station activity with each station's details."""
    t = Tables(spark, root)
    return tr.station_activity(tr.prepare_trips(t.journeys), t.docks)


STATION_ACTIVITY_SQL = PARSED + "," + MERGED + """
SELECT d.id, d.district, d.location, d.lat, d.lng,
       CAST(year(m.time) AS INTEGER) AS year, CAST(month(m.time) AS INTEGER) AS month,
       CAST(day(m.time) AS INTEGER) AS day, m.time, m.start_count, m.end_count
FROM merged m JOIN docks d ON d.id = m.station_id"""


def directional_flows(spark: SparkSession, root: str) -> DataFrame:
    """Trips per station, bucket, direction and the station at the other end."""
    return tr.directional_flows(parsed_trips(spark, root))


DIRECTIONAL_FLOWS_SQL = PARSED + """,
items AS (
  SELECT start_station_id AS station_id, start_bucket AS time, 'departure' AS direction,
         end_station_id AS other_station_id FROM parsed
  UNION ALL
  SELECT end_station_id, end_bucket, 'arrival', start_station_id FROM parsed
)
SELECT station_id, CAST(time AS DATE) AS date, time, direction, other_station_id,
       count(*) AS trip_count
FROM items GROUP BY station_id, time, direction, other_station_id"""


def activity_preview(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The first ``n`` station activity rows by time (nulls last), then id and the rest."""
    order = [F.col("time").asc_nulls_last()] + [
        F.col(c).asc_nulls_first()
        for c in ("id", "lat", "lng", "location", "start_count", "end_count")]
    return station_activity(spark, root).orderBy(*order).limit(n)


ACTIVITY_PREVIEW_SQL = STATION_ACTIVITY_SQL + """
ORDER BY time ASC NULLS LAST, id ASC NULLS FIRST, lat ASC NULLS FIRST, lng ASC NULLS FIRST,
         location ASC NULLS FIRST, start_count ASC NULLS FIRST, end_count ASC NULLS FIRST
LIMIT 20"""


def cluster_journeys_by_station(spark: SparkSession, root: str, n: int | None = None) -> DataFrame:
    """Parsed trips laid out so that rows of one start station share a partition."""
    return tr.cluster_by_station(parsed_trips(spark, root), n)


CLUSTER_JOURNEYS_BY_STATION_SQL = PARSED_JOURNEYS_SQL


def station_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Bounding box of all docking stations."""
    return st.station_bounds(Tables(spark, root).docks)


STATION_BOUNDS_SQL = """
SELECT min(lat) AS min_lat, max(lat) AS max_lat, min(lng) AS min_lng, max(lng) AS max_lng
FROM docks"""


def first_stations(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The first ``k`` docking stations in district order."""
    return st.first_stations(Tables(spark, root).docks, k)


FIRST_STATIONS_SQL = """
SELECT district, id, lat, lng, location FROM docks
ORDER BY district NULLS FIRST, id NULLS FIRST, location NULLS FIRST, lat NULLS FIRST,
         lng NULLS FIRST
LIMIT 10"""


def shared_station_view(spark: SparkSession, root: str) -> DataFrame:
    """The docking-station list published as ``global_temp.bikepoints``.

    The rows are read back by SQL from a second session of the same application,
    which proves every session can see the shared name.
    """
    docks = Tables(spark, root).docks.select("id", "district", "location", "lat", "lng")
    global_view(docks, "bikepoints")
    other = spark.newSession()
    db = other.conf.get("spark.sql.globalTempDatabase", "global_temp")
    return other.sql(f"SELECT id, district, location, lat, lng FROM {db}.bikepoints")


SHARED_STATION_VIEW_SQL = "SELECT id, district, location, lat, lng FROM docks"


def read_parsed_journeys(spark: SparkSession, trips_glob: str, base: str | None = None) -> DataFrame:
    """Read trip export CSV files (headers checked, a reordered file fails the read),
    parse them and register the rows as the session view ``parsed_journeys``."""
    from dockflow.sources.readers import read_trips
    return session_view(tr.prepare_trips(read_trips(spark, trips_glob, base)), "parsed_journeys")


def directional_flows_job(spark: SparkSession, trips_glob: str, output: str,
                          mode: str = "append") -> DataFrame:
    """Build directional flows from trip export files and write them as a Parquet table."""
    from dockflow.sources.readers import read_trips
    flows = tr.directional_flows(tr.prepare_trips(read_trips(spark, trips_glob)))
    flows.write.mode(mode).parquet(output)
    return flows
