"""Where bikes go, where they are left, and how to bring them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dockflow.operators import bikes, itineraries, rebalancing, shifts
from dockflow.operators.curated import latest_rental_lines
from dockflow.operators.quality import annotate_journeys, valid_journeys
from dockflow.operators.trips import prepare_trips
from dockflow.plans.bike_days_store import bikes_in_all_periods, merge_bike_days
from dockflow.plans.reference_sql import PARSED
from dockflow.plans.trip_tables import parsed_trips
from dockflow.session import scratch_path
from dockflow.sources.tables import Tables


def rebalancing_plan(spark: SparkSession, root: str) -> DataFrame:
    """Per night, the bikes to carry between stations to undo the day, over the least distance."""
    return rebalancing.rebalancing_plan(parsed_trips(spark, root), Tables(spark, root).docks)


def bike_itineraries(spark: SparkSession, root: str) -> DataFrame:
    """Chains of stations that at least one bike in a thousand passed through in a row."""
    trips = valid_journeys(annotate_journeys(Tables(spark, root).journeys))
    return itineraries.bike_itineraries(latest_rental_lines(trips))


def demand_shifts(spark: SparkSession, root: str) -> DataFrame:
    """Lasting changes of each station's share of all e-bike departures."""
    return shifts.demand_shifts(prepare_trips(Tables(spark, root).ebike_journeys))


def bike_whereabouts(spark: SparkSession, root: str) -> DataFrame:
    """Where every bike was last left, since when, and which bikes never came back."""
    return bikes.bike_whereabouts(parsed_trips(spark, root))


BIKE_WHEREABOUTS_SQL = PARSED + """,
last AS (SELECT *, row_number() OVER (PARTITION BY bike_id ORDER BY start_ts DESC, rental_id DESC,
           extract_file DESC, end_ts DESC NULLS LAST, end_station_id DESC NULLS LAST) AS r
         FROM parsed WHERE start_ts IS NOT NULL)
SELECT bike_id, rental_id, end_ts IS NOT NULL OR end_station_id IS NOT NULL AS returned,
       end_station_id AS station_id,
       CASE WHEN end_ts IS NOT NULL OR end_station_id IS NOT NULL THEN end_ts ELSE start_ts END AS since
FROM last WHERE r = 1"""


def bikes_used_any_period(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Different bikes used in every period of days, from a store that new files are merged into.

    The trips are merged as one batch into ``store`` (by default a new one below the
    checkpoint folder).
    """
    path = store or scratch_path(spark, "bike_days")
    merge_bike_days(spark, parsed_trips(spark, root), "all", path)
    return bikes_in_all_periods(spark, path)


BIKES_USED_ANY_PERIOD_SQL = PARSED + """,
uses AS (SELECT DISTINCT bike_id, CAST(start_ts AS DATE) AS day FROM parsed
         WHERE start_ts IS NOT NULL AND bike_id IS NOT NULL),
steps AS (SELECT day, lag(day) OVER (PARTITION BY bike_id ORDER BY day) AS earlier FROM uses),
counts AS (SELECT day, earlier, count(*) AS n FROM steps GROUP BY ALL),
days AS (SELECT DISTINCT day FROM uses),
fresh AS (SELECT f.day AS first_date, d.day, coalesce(sum(n), 0) AS n
          FROM days f JOIN days d ON d.day >= f.day
          LEFT JOIN counts c ON c.day = d.day AND (earlier IS NULL OR earlier < f.day) GROUP BY ALL)
SELECT first_date, day AS last_date,
       CAST(sum(n) OVER (PARTITION BY first_date ORDER BY day) AS BIGINT) AS bikes FROM fresh"""
