"""Origin-destination pairs: counts, top routes, asymmetry, distances and districts.

Route statistics first reduce trips to one row per station pair; the number of
pairs is bounded by the square of the station count, not by the trip count, so
every later step works on a small table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockflow.functions.columns import haversine_m, whole_minutes
from dockflow.operators.stations import station_districts, station_positions
from dockflow.session import keep_small


def od_pair_counts(trips: DataFrame) -> DataFrame:
    """Trips and mean non-negative stated duration per (start, end) station pair."""
    known = trips.where(F.col("start_station_id").isNotNull()
                        & F.col("end_station_id").isNotNull())
    d = F.col("duration_s")
    return (known.groupBy("start_station_id", "end_station_id")
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.avg(F.when(d >= 0, d)).alias("mean_duration_s")))


def duration_outliers(trips: DataFrame, deviations: float = 3.0) -> DataFrame:
    """Trips whose stated duration lies over ``deviations`` standard deviations from the
    mean of their station pair.

    Lines without both stations or a non-negative duration are left out. The statistics
    are saved first (one row per pair), so Spark knows their size when it joins the trips.
    """
    pair = ["start_station_id", "end_station_id"]
    timed = trips.where(F.col(pair[0]).isNotNull() & F.col(pair[1]).isNotNull()
                        & (F.col("duration_s") >= 0))
    typical = keep_small(timed.groupBy(*pair)
                         .agg(F.avg("duration_s").alias("mean_duration_s"),
                              F.stddev_pop("duration_s").alias("sd"))
                         .where(F.col("sd") > 0))
    z = (F.col("duration_s") - F.col("mean_duration_s")) / F.col("sd")
    return (timed.join(typical, pair).withColumn("z", z).where(F.abs("z") > deviations)
            .select("rental_id", "extract_file", *pair, "duration_s", "mean_duration_s", "z"))


def top_routes(trips: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` busiest routes between different stations, ranked 1 to k.

    Ordering with a limit is planned as a per-partition top-k and a merge of
    k rows per partition; ranks are numbered on those k rows only.
    """
    pairs = od_pair_counts(trips).where(F.col("start_station_id") != F.col("end_station_id"))
    order = [F.col("trips").desc(), F.col("start_station_id"), F.col("end_station_id")]
    top = pairs.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"),
                      "start_station_id", "end_station_id", "trips")


def route_asymmetry(trips: DataFrame) -> DataFrame:
    """Trips each way between two stations and how uneven they are."""
    pairs = od_pair_counts(trips).where(F.col("start_station_id") != F.col("end_station_id"))
    a = F.least("start_station_id", "end_station_id")
    b = F.greatest("start_station_id", "end_station_id")
    forward = F.col("start_station_id") < F.col("end_station_id")
    out = (pairs.groupBy(a.alias("station_a"), b.alias("station_b"))
           .agg(F.sum(F.when(forward, F.col("trips")).otherwise(0)).alias("a_to_b"),
                F.sum(F.when(~forward, F.col("trips")).otherwise(0)).alias("b_to_a")))
    return out.select("station_a", "station_b", "a_to_b", "b_to_a",
                      (F.col("a_to_b") - F.col("b_to_a")).alias("imbalance"),
                      (F.col("a_to_b") / (F.col("a_to_b") + F.col("b_to_a"))).alias("share_a_to_b"))


def round_trip_share(trips: DataFrame) -> DataFrame:
    """Share of each station's departures that end at the same station."""
    deps = trips.where(F.col("start_station_id").isNotNull())
    return (deps.groupBy(F.col("start_station_id").alias("station_id"))
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.count_if(F.col("end_station_id") == F.col("start_station_id"))
                 .alias("round_trips"))
            .withColumn("share", F.col("round_trips") / F.col("trips")))


def duration_stats_by_station(trips: DataFrame) -> DataFrame:
    """Count, extremes, mean and lower median of stated durations per start station.

    The median is exact (``percentile_disc``); its aggregation buffer holds one
    counter per distinct duration, so a very busy station costs memory in
    proportion to its distinct durations, not its trips.
    """
    rows = trips.where(F.col("start_station_id").isNotNull()
                       & F.col("duration_s").isNotNull() & (F.col("duration_s") >= 0))
    median = F.percentile_disc("duration_s", 0.5) if hasattr(F, "percentile_disc") else \
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY duration_s)")
    return (rows.groupBy(F.col("start_station_id").alias("station_id"))
            .agg(F.count(F.lit(1)).alias("n"), F.min("duration_s").alias("min_s"),
                 F.max("duration_s").alias("max_s"), F.avg("duration_s").alias("mean_s"),
                 median.cast("bigint").alias("median_s")))


def trip_distance_speed(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Great-circle distance and average speed of every trip between known stations.

    Station positions (one per id) form a small, fixed-size table; Spark
    broadcasts it when its measured size allows and shuffles otherwise.
    """
    pos = station_positions(stations)
    s = pos.select(F.col("station_id").alias("start_station_id"),
                   F.col("lat").alias("_slat"), F.col("lng").alias("_slng"))
    e = pos.select(F.col("station_id").alias("end_station_id"),
                   F.col("lat").alias("_elat"), F.col("lng").alias("_elng"))
    rows = (trips.where(F.col("start_ts").isNotNull() & F.col("end_ts").isNotNull())
            .join(s, "start_station_id").join(e, "end_station_id"))
    minutes = whole_minutes("start_ts", "end_ts")
    dist = haversine_m("_slat", "_slng", "_elat", "_elng")
    return rows.select(
        "rental_id", "start_station_id", "end_station_id", dist.alias("distance_m"),
        minutes.alias("minutes"),
        F.when(minutes > 0, dist / 1000 / (minutes / 60)).alias("speed_kmh"))


def district_od_flows(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Trips between districts, origin to destination (null district is a value)."""
    pairs = od_pair_counts(trips)
    districts = station_districts(stations)
    fr = districts.select(F.col("station_id").alias("start_station_id"),
                          F.col("district").alias("from_district"))
    to = districts.select(F.col("station_id").alias("end_station_id"),
                          F.col("district").alias("to_district"))
    return (pairs.join(fr, "start_station_id", "left").join(to, "end_station_id", "left")
            .groupBy("from_district", "to_district")
            .agg(F.sum("trips").alias("trips")))
