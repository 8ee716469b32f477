"""Trip analyses over a folder of tables: daily totals, profiles, routes and bikes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dockflow.operators import activity as act
from dockflow.operators import bikes
from dockflow.operators import routes
from dockflow.plans.reference_sql import MERGED, PARSED
from dockflow.plans.trip_tables import parsed_trips
from dockflow.sources.tables import Tables


def _with_docks(spark: SparkSession, root: str):
    t = Tables(spark, root)
    return parsed_trips(spark, root), t.docks


_ITEMS = PARSED + """,
items AS (
  SELECT start_station_id AS station_id, CAST(start_ts AS DATE) AS date, true AS dep FROM parsed
  WHERE start_station_id IS NOT NULL AND start_ts IS NOT NULL
  UNION ALL
  SELECT end_station_id, CAST(end_ts AS DATE), false FROM parsed
  WHERE end_station_id IS NOT NULL AND end_ts IS NOT NULL
),
daily AS (
  SELECT station_id, date, count(*) FILTER (WHERE dep) AS departures,
         count(*) FILTER (WHERE NOT dep) AS arrivals
  FROM items GROUP BY ALL
),
deps AS (SELECT station_id, date, departures FROM daily WHERE departures > 0),
districts AS (SELECT id AS station_id, min(district) AS district FROM docks GROUP BY id)"""


def station_daily_totals(spark: SparkSession, root: str) -> DataFrame:
    """Departures, arrivals and net flow per station per day."""
    return act.station_daily_totals(parsed_trips(spark, root))


STATION_DAILY_TOTALS_SQL = _ITEMS + """
SELECT station_id, date, departures, arrivals, arrivals - departures AS net_flow FROM daily"""


def district_daily_activity(spark: SparkSession, root: str) -> DataFrame:
    """Departures, arrivals and active stations per district per day."""
    return act.district_daily_activity(*_with_docks(spark, root))


DISTRICT_DAILY_ACTIVITY_SQL = _ITEMS + """
SELECT s.district, i.date, count(*) FILTER (WHERE dep) AS departures,
       count(*) FILTER (WHERE NOT dep) AS arrivals,
       count(DISTINCT i.station_id) AS active_stations
FROM items i LEFT JOIN districts s ON s.station_id = i.station_id GROUP BY ALL"""


def top_stations_daily(spark: SparkSession, root: str) -> DataFrame:
    """The ten busiest departure stations of each day."""
    return act.top_stations_daily(parsed_trips(spark, root))


TOP_STATIONS_DAILY_SQL = _ITEMS + """
SELECT date, CAST(rank AS INTEGER) AS rank, station_id, departures FROM (
  SELECT *, row_number() OVER (PARTITION BY date ORDER BY departures DESC, station_id) AS rank
  FROM deps) WHERE rank <= 10"""


def hour_of_week_profile(spark: SparkSession, root: str) -> DataFrame:
    """Departures per station, weekday and hour, averaged over the weeks covered."""
    return act.hour_of_week_profile(parsed_trips(spark, root))


HOUR_OF_WEEK_PROFILE_SQL = PARSED + """,
d AS (SELECT * FROM parsed WHERE start_station_id IS NOT NULL AND start_ts IS NOT NULL),
span AS (SELECT isodow(x) AS weekday, count(*) AS n FROM (
  SELECT unnest(generate_series(min(CAST(start_ts AS DATE)), max(CAST(start_ts AS DATE)),
                                INTERVAL 1 DAY)) AS x FROM d) GROUP BY ALL)
SELECT start_station_id AS station_id, CAST(isodow(start_ts) AS INTEGER) AS weekday,
       CAST(hour(start_ts) AS INTEGER) AS hour, count(*) AS departures,
       count(*) / any_value(span.n) AS avg_departures
FROM d JOIN span ON span.weekday = isodow(start_ts)
GROUP BY start_station_id, isodow(start_ts), hour(start_ts)"""


def peak_bucket_per_station(spark: SparkSession, root: str) -> DataFrame:
    """The ten-minute time of day with most departures at each station."""
    return act.peak_bucket_per_station(parsed_trips(spark, root))


PEAK_BUCKET_PER_STATION_SQL = PARSED + """,
s AS (SELECT start_station_id AS station_id, strftime(start_bucket, '%H:%M') AS slot,
             count(*) AS departures
      FROM parsed WHERE start_station_id IS NOT NULL AND start_bucket IS NOT NULL GROUP BY ALL)
SELECT station_id, slot, departures FROM (
  SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY departures DESC, slot) AS r
  FROM s) WHERE r = 1"""


def station_stock_running(spark: SparkSession, root: str) -> DataFrame:
    """Running change in bikes at each station, bucket by bucket."""
    return act.station_stock_running(parsed_trips(spark, root))


STATION_STOCK_RUNNING_SQL = PARSED + "," + MERGED + """
SELECT station_id, time, end_count - start_count AS change,
       CAST(sum(end_count - start_count) OVER (PARTITION BY station_id ORDER BY time) AS BIGINT)
         AS running_change
FROM merged WHERE station_id IS NOT NULL AND time IS NOT NULL"""


def rolling_7day_departures(spark: SparkSession, root: str) -> DataFrame:
    """Seven-day rolling departures per station."""
    return act.rolling_7day_departures(parsed_trips(spark, root))


ROLLING_7DAY_DEPARTURES_SQL = _ITEMS + """
SELECT a.station_id, a.date, a.departures, CAST(sum(b.departures) AS BIGINT) AS departures_7d
FROM deps a JOIN deps b ON a.station_id = b.station_id AND b.date BETWEEN a.date - 6 AND a.date
GROUP BY a.station_id, a.date, a.departures"""


def station_idle_days(spark: SparkSession, root: str) -> DataFrame:
    """Days without any trip, and the longest idle stretch, for every docking station."""
    return act.station_idle_days(*_with_docks(spark, root))


STATION_IDLE_DAYS_SQL = _ITEMS + """,
span AS (SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
         FROM items),
ids AS (SELECT DISTINCT id AS station_id FROM docks),
grid AS (SELECT ids.station_id, span.date,
                EXISTS (SELECT 1 FROM items i WHERE i.station_id = ids.station_id
                        AND i.date = span.date) AS active
         FROM ids, span),
runs AS (SELECT station_id, active,
                row_number() OVER (PARTITION BY station_id ORDER BY date)
                - row_number() OVER (PARTITION BY station_id, active ORDER BY date) AS grp
         FROM grid),
idle AS (SELECT station_id, max(n) AS longest FROM (
           SELECT station_id, grp, count(*) AS n FROM runs WHERE NOT active GROUP BY ALL)
         GROUP BY station_id)
SELECT g.station_id, CAST(count(*) FILTER (WHERE active) AS INTEGER) AS active_days,
       CAST(count(*) FILTER (WHERE NOT active) AS INTEGER) AS idle_days,
       CAST(coalesce(any_value(idle.longest), 0) AS INTEGER) AS longest_idle
FROM grid g LEFT JOIN idle ON idle.station_id = g.station_id GROUP BY g.station_id"""


def first_last_departure_daily(spark: SparkSession, root: str) -> DataFrame:
    """First and last departure time at each station on each day."""
    return act.first_last_departure_daily(parsed_trips(spark, root))


FIRST_LAST_DEPARTURE_DAILY_SQL = PARSED + """
SELECT start_station_id AS station_id, CAST(start_ts AS DATE) AS date,
       min(start_ts) AS first_departure, max(start_ts) AS last_departure, count(*) AS departures
FROM parsed WHERE start_station_id IS NOT NULL AND start_ts IS NOT NULL GROUP BY ALL"""


def docks_without_trips(spark: SparkSession, root: str) -> DataFrame:
    """Docking stations that no trip starts or ends at."""
    return act.docks_without_trips(*_with_docks(spark, root))


DOCKS_WITHOUT_TRIPS_SQL = PARSED + """,
used AS (SELECT start_station_id AS id FROM parsed UNION SELECT end_station_id FROM parsed)
SELECT id, district, location, lat, lng FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY location NULLS FIRST,
         district NULLS FIRST, lat NULLS FIRST, lng NULLS FIRST) AS r
  FROM docks WHERE id NOT IN (SELECT id FROM used WHERE id IS NOT NULL)) WHERE r = 1"""


def od_pair_counts(spark: SparkSession, root: str) -> DataFrame:
    """Trips and mean stated duration for every origin-destination station pair."""
    return routes.od_pair_counts(parsed_trips(spark, root))


_OD = PARSED + """,
od AS (SELECT start_station_id, end_station_id, count(*) AS trips,
              avg(duration_s) FILTER (WHERE duration_s >= 0) AS mean_duration_s
       FROM parsed WHERE start_station_id IS NOT NULL AND end_station_id IS NOT NULL
       GROUP BY ALL)"""

OD_PAIR_COUNTS_SQL = _OD + "\nSELECT * FROM od"


def trip_duration_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Trips that took far longer or shorter than is typical between their two stations."""
    return routes.duration_outliers(parsed_trips(spark, root))


TRIP_DURATION_OUTLIERS_SQL = PARSED + """,
timed AS (SELECT * FROM parsed WHERE start_station_id IS NOT NULL
          AND end_station_id IS NOT NULL AND duration_s >= 0),
typical AS (SELECT start_station_id, end_station_id, avg(duration_s) AS mean_duration_s,
                   stddev_pop(duration_s) AS sd FROM timed GROUP BY ALL)
SELECT rental_id, extract_file, start_station_id, end_station_id, duration_s, mean_duration_s,
       (duration_s - mean_duration_s) / sd AS z
FROM timed JOIN typical USING (start_station_id, end_station_id)
WHERE sd > 0 AND abs((duration_s - mean_duration_s) / sd) > 3"""


def top_routes(spark: SparkSession, root: str) -> DataFrame:
    """The 20 most travelled routes between two different stations."""
    return routes.top_routes(parsed_trips(spark, root))


TOP_ROUTES_SQL = _OD + """
SELECT CAST(row_number() OVER (ORDER BY trips DESC, start_station_id, end_station_id) AS INTEGER)
         AS rank, start_station_id, end_station_id, trips
FROM od WHERE start_station_id <> end_station_id
ORDER BY trips DESC, start_station_id, end_station_id LIMIT 20"""


def route_asymmetry(spark: SparkSession, root: str) -> DataFrame:
    """How unevenly trips run in the two directions between two stations."""
    return routes.route_asymmetry(parsed_trips(spark, root))


ROUTE_ASYMMETRY_SQL = _OD + """,
pairs AS (
  SELECT least(start_station_id, end_station_id) AS station_a,
         greatest(start_station_id, end_station_id) AS station_b,
         CAST(sum(CASE WHEN start_station_id < end_station_id THEN trips ELSE 0 END) AS BIGINT)
           AS a_to_b,
         CAST(sum(CASE WHEN start_station_id > end_station_id THEN trips ELSE 0 END) AS BIGINT)
           AS b_to_a
  FROM od WHERE start_station_id <> end_station_id GROUP BY ALL)
SELECT station_a, station_b, a_to_b, b_to_a, a_to_b - b_to_a AS imbalance,
       a_to_b / (a_to_b + b_to_a) AS share_a_to_b FROM pairs"""


def round_trip_share(spark: SparkSession, root: str) -> DataFrame:
    """Share of each station's departures that return to the same station."""
    return routes.round_trip_share(parsed_trips(spark, root))


ROUND_TRIP_SHARE_SQL = PARSED + """
SELECT start_station_id AS station_id, count(*) AS trips,
       count(*) FILTER (WHERE end_station_id = start_station_id) AS round_trips,
       count(*) FILTER (WHERE end_station_id = start_station_id) / count(*) AS share
FROM parsed WHERE start_station_id IS NOT NULL GROUP BY ALL"""


def duration_stats_by_station(spark: SparkSession, root: str) -> DataFrame:
    """Exact summary of stated trip durations per start station."""
    return routes.duration_stats_by_station(parsed_trips(spark, root))


DURATION_STATS_BY_STATION_SQL = PARSED + """,
d AS (SELECT start_station_id AS station_id, duration_s FROM parsed
      WHERE start_station_id IS NOT NULL AND duration_s >= 0),
ranked AS (SELECT *, count(*) OVER (PARTITION BY station_id ORDER BY duration_s
                                    RANGE UNBOUNDED PRECEDING) AS at_most,
                  count(*) OVER (PARTITION BY station_id) AS n FROM d)
SELECT station_id, any_value(n) AS n, min(duration_s) AS min_s, max(duration_s) AS max_s,
       avg(duration_s) AS mean_s, min(duration_s) FILTER (WHERE 2 * at_most >= n) AS median_s
FROM ranked GROUP BY station_id"""


def trip_distance_speed(spark: SparkSession, root: str) -> DataFrame:
    """Straight-line distance and average speed of each trip between known stations."""
    return routes.trip_distance_speed(*_with_docks(spark, root))


TRIP_DISTANCE_SPEED_SQL = PARSED + """,
pos AS (SELECT id, avg(lat) AS lat, avg(lng) AS lng FROM docks
        WHERE lat IS NOT NULL AND lng IS NOT NULL GROUP BY id),
t AS (SELECT p.rental_id, p.start_station_id, p.end_station_id,
             date_diff('minute', p.start_ts, p.end_ts) AS minutes,
             2 * 6371000.0 * asin(least(1.0, sqrt(
               pow(sin((radians(e.lat) - radians(s.lat)) / 2), 2)
               + cos(radians(s.lat)) * cos(radians(e.lat))
                 * pow(sin((radians(e.lng) - radians(s.lng)) / 2), 2)))) AS distance_m
      FROM parsed p JOIN pos s ON s.id = p.start_station_id JOIN pos e ON e.id = p.end_station_id
      WHERE p.start_ts IS NOT NULL AND p.end_ts IS NOT NULL)
SELECT rental_id, start_station_id, end_station_id, distance_m, minutes,
       CASE WHEN minutes > 0 THEN distance_m / 1000 / (minutes / 60) END AS speed_kmh FROM t"""


def district_od_flows(spark: SparkSession, root: str) -> DataFrame:
    """Trip counts between districts, origin to destination."""
    return routes.district_od_flows(*_with_docks(spark, root))


DISTRICT_OD_FLOWS_SQL = _OD + """,
districts AS (SELECT id, min(district) AS district FROM docks GROUP BY id)
SELECT f.district AS from_district, t.district AS to_district, CAST(sum(trips) AS BIGINT) AS trips
FROM od LEFT JOIN districts f ON f.id = od.start_station_id
        LEFT JOIN districts t ON t.id = od.end_station_id
GROUP BY ALL"""


def bikes_in_use(spark: SparkSession, root: str) -> DataFrame:
    """Number of trips under way in each ten-minute period."""
    return bikes.bikes_in_use(parsed_trips(spark, root))


BIKES_IN_USE_SQL = PARSED + """,
ok AS (SELECT * FROM parsed WHERE start_ts IS NOT NULL AND end_ts IS NOT NULL
       AND end_ts >= start_ts),
periods AS (SELECT unnest(generate_series(min(start_bucket), max(end_bucket),
                                          INTERVAL 10 MINUTE)) AS time FROM ok),
ev AS (SELECT start_bucket AS time, 1 AS d FROM ok
       UNION ALL SELECT end_bucket + INTERVAL 10 MINUTE, -1 FROM ok),
dd AS (SELECT time, sum(d) AS d FROM ev GROUP BY time)
SELECT p.time, CAST(sum(coalesce(dd.d, 0)) OVER (ORDER BY p.time) AS BIGINT) AS in_use
FROM periods p LEFT JOIN dd ON dd.time = p.time"""


def bike_daily_usage(spark: SparkSession, root: str) -> DataFrame:
    """Trips and riding time per bike per day."""
    return bikes.bike_daily_usage(parsed_trips(spark, root))


BIKE_DAILY_USAGE_SQL = PARSED + """
SELECT bike_id, CAST(start_ts AS DATE) AS date, count(*) AS trips,
       CAST(coalesce(sum(duration_s) FILTER (WHERE duration_s >= 0), 0) AS BIGINT) AS ride_s
FROM parsed WHERE start_ts IS NOT NULL GROUP BY ALL"""


_RIDES = PARSED + """,
rides AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY rental_id ORDER BY extract_file, start_ts, end_ts
             NULLS FIRST, bike_id, start_station_id NULLS FIRST, end_station_id NULLS FIRST,
             duration_s NULLS FIRST) AS r
    FROM parsed WHERE start_ts IS NOT NULL) WHERE r = 1),
seq AS (
  SELECT *, lag(rental_id) OVER w AS prev_rental_id,
         lag(end_station_id) OVER w AS prev_end, lag(end_ts) OVER w AS prev_end_ts
  FROM rides WINDOW w AS (PARTITION BY bike_id ORDER BY start_ts, rental_id))"""


def bike_relocations(spark: SparkSession, root: str) -> DataFrame:
    """Consecutive trips of a bike that start away from where the previous one ended."""
    return bikes.bike_relocations(parsed_trips(spark, root))


BIKE_RELOCATIONS_SQL = _RIDES + """
SELECT bike_id, prev_rental_id, rental_id AS next_rental_id, prev_end AS from_station,
       start_station_id AS to_station, date_diff('minute', prev_end_ts, start_ts) AS gap_minutes
FROM seq WHERE prev_end IS NOT NULL AND start_station_id IS NOT NULL
  AND prev_end <> start_station_id"""


def bike_idle_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Trips per bike and the longest time it stood unused between trips."""
    return bikes.bike_idle_gaps(parsed_trips(spark, root))


BIKE_IDLE_GAPS_SQL = _RIDES + """
SELECT bike_id, count(*) AS trips, min(start_ts) AS first_start, max(end_ts) AS last_end,
       max(date_diff('minute', prev_end_ts, start_ts)) AS longest_idle_minutes
FROM seq GROUP BY bike_id"""


def station_rebalancing_need(spark: SparkSession, root: str) -> DataFrame:
    """Typical daily net flow of bikes per station and hour of day."""
    return act.station_rebalancing_need(parsed_trips(spark, root))


STATION_REBALANCING_NEED_SQL = _ITEMS.replace(
    "CAST(start_ts AS DATE) AS date, true AS dep",
    "CAST(start_ts AS DATE) AS date, hour(start_ts) AS hour, true AS dep").replace(
    "SELECT end_station_id, CAST(end_ts AS DATE), false FROM parsed",
    "SELECT end_station_id, CAST(end_ts AS DATE), hour(end_ts), false FROM parsed") + """,
span AS (SELECT date_diff('day', min(date), max(date)) + 1 AS n FROM items)
SELECT station_id, CAST(hour AS INTEGER) AS hour,
       count(*) FILTER (WHERE dep) / any_value(span.n) AS avg_departures,
       count(*) FILTER (WHERE NOT dep) / any_value(span.n) AS avg_arrivals,
       (count(*) FILTER (WHERE NOT dep) - count(*) FILTER (WHERE dep)) / any_value(span.n)
         AS avg_net
FROM items, span GROUP BY station_id, hour"""
