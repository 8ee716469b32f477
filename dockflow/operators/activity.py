"""Station-level activity over days, hours and ten-minute buckets."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockflow.operators.stations import station_districts
from dockflow.operators.trips import station_counts
from dockflow.session import keep_small


def trip_items(trips: DataFrame) -> DataFrame:
    """Departures and arrivals as dated items ``(station_id, date, ts, is_departure)``.

    A departure is (start station, start time), an arrival (end station, end
    time); items with a null station or time are skipped.
    """
    ends = F.array(
        F.struct(F.col("start_station_id").alias("station_id"),
                 F.col("start_ts").alias("ts"), F.lit(True).alias("is_departure")),
        F.struct(F.col("end_station_id").alias("station_id"),
                 F.col("end_ts").alias("ts"), F.lit(False).alias("is_departure")),
    )
    return (trips.select(F.inline(ends))
            .where(F.col("station_id").isNotNull() & F.col("ts").isNotNull())
            .withColumn("date", F.to_date("ts")))


def station_daily_totals(trips: DataFrame) -> DataFrame:
    """Departures, arrivals and net flow (arrivals - departures) per station per day."""
    return (trip_items(trips).groupBy("station_id", "date")
            .agg(F.count_if("is_departure").alias("departures"),
                 F.count_if(~F.col("is_departure")).alias("arrivals"))
            .withColumn("net_flow", F.col("arrivals") - F.col("departures")))


def daily_departures(trips: DataFrame) -> DataFrame:
    """Departures per (station_id, date), only where there is at least one."""
    return (trips.where(F.col("start_station_id").isNotNull() & F.col("start_ts").isNotNull())
            .groupBy(F.col("start_station_id").alias("station_id"),
                     F.to_date("start_ts").alias("date"))
            .agg(F.count(F.lit(1)).alias("departures")))


def district_daily_activity(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Departures, arrivals and active stations per district per day.

    Trips are first reduced to one row per station and day, so the join with
    the district of each station touches aggregated rows only.
    """
    daily = station_daily_totals(trips)
    districts = station_districts(stations)
    return (daily.join(districts, "station_id", "left")
            .groupBy("district", "date")
            .agg(F.sum("departures").alias("departures"), F.sum("arrivals").alias("arrivals"),
                 F.count(F.lit(1)).alias("active_stations")))


def top_stations_daily(trips: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` stations with most departures on each day, ties to the smaller id."""
    w = Window.partitionBy("date").orderBy(F.col("departures").desc(), F.col("station_id"))
    return (daily_departures(trips).withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select("date", "rank", "station_id", "departures"))


def date_span(dates: DataFrame, col: str = "date") -> DataFrame:
    """All calendar dates from the earliest to the latest ``col`` value, one per row.

    The result has one row per day of the span, however many rows ``dates`` has.
    """
    bounds = dates.agg(F.min(col).alias("lo"), F.max(col).alias("hi"))
    return bounds.select(F.explode(F.sequence("lo", "hi")).alias("date"))


def hour_of_week_profile(trips: DataFrame) -> DataFrame:
    """Departures per station, weekday (1 = Monday) and hour, and their weekly average."""
    deps = trips.where(F.col("start_station_id").isNotNull() & F.col("start_ts").isNotNull())
    weekday = F.weekday(F.col("start_ts")) + 1
    counts = keep_small(
        deps.groupBy(F.col("start_station_id").alias("station_id"),
                     weekday.alias("weekday"), F.hour("start_ts").alias("hour"))
        .agg(F.count(F.lit(1)).alias("departures"),
             F.min(F.to_date("start_ts")).alias("_lo"),
             F.max(F.to_date("start_ts")).alias("_hi")))
    # Dates of the span per weekday, from the aggregated counts (one pass over trips).
    bounds = counts.agg(F.min("_lo").alias("lo"), F.max("_hi").alias("hi"))
    weeks = (bounds.select(F.explode(F.sequence("lo", "hi")).alias("date"))
             .groupBy((F.weekday("date") + 1).alias("weekday"))
             .agg(F.count(F.lit(1)).alias("n_days")))
    # ``weeks`` has at most seven rows.
    return (counts.join(F.broadcast(weeks), "weekday")
            .select("station_id", "weekday", "hour", "departures",
                    (F.col("departures") / F.col("n_days")).alias("avg_departures")))


def peak_bucket_per_station(trips: DataFrame) -> DataFrame:
    """The ten-minute time of day with most departures per station, ties to the earliest."""
    deps = trips.where(F.col("start_station_id").isNotNull() & F.col("start_bucket").isNotNull())
    slots = (deps.groupBy(F.col("start_station_id").alias("station_id"),
                          F.date_format("start_bucket", "HH:mm").alias("slot"))
             .agg(F.count(F.lit(1)).alias("departures")))
    w = Window.partitionBy("station_id").orderBy(F.col("departures").desc(), F.col("slot"))
    return (slots.withColumn("_r", F.row_number().over(w)).where("_r = 1")
            .select("station_id", "slot", "departures"))


def station_stock_running(trips: DataFrame) -> DataFrame:
    """Running change in bikes per station, bucket by bucket (arrivals - departures)."""
    counts = station_counts(trips).where(
        F.col("station_id").isNotNull() & F.col("time").isNotNull())
    w = (Window.partitionBy("station_id").orderBy("time")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    change = (F.col("end_count") - F.col("start_count"))
    return (counts.select("station_id", "time", change.alias("change"))
            .withColumn("running_change", F.sum("change").over(w)))


def rolling_7day_departures(trips: DataFrame) -> DataFrame:
    """Departures per station and day with the sum over that day and the six before."""
    daily = daily_departures(trips).withColumn("_d", F.unix_date("date"))
    w = Window.partitionBy("station_id").orderBy("_d").rangeBetween(-6, 0)
    return daily.select("station_id", "date", "departures",
                        F.sum("departures").over(w).alias("departures_7d"))


def station_idle_days(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Active days, idle days and the longest idle stretch of every docking station.

    The span runs over all dated items. For each station the idle stretches are
    the gaps between its consecutive active dates plus the lead-in and tail of
    the span; a station without items is idle for the whole span.
    """
    items = trip_items(trips)
    active = items.select("station_id", "date").distinct()
    w = Window.partitionBy("station_id").orderBy("date")
    gaps = active.withColumn("_prev", F.lag("date").over(w))
    per_station = keep_small(
        gaps.groupBy("station_id")
        .agg(F.count(F.lit(1)).alias("active_days"),
             F.max(F.date_diff("date", "_prev") - 1).alias("_gap"),
             F.min("date").alias("_first"), F.max("date").alias("_last")))
    # The span's ends come from the per-station table (one row per station), as
    # a scalar subquery; no second pass over the trips.
    span = per_station.agg(F.struct(F.min("_first").alias("lo"),
                                    F.max("_last").alias("hi"))).scalar()
    lo, hi = span.getField("lo"), span.getField("hi")
    ids = stations.select(F.col("id").alias("station_id")).distinct()
    joined = ids.join(per_station, "station_id", "left")
    span_len = F.date_diff(hi, lo) + 1
    active_days = F.coalesce("active_days", F.lit(0))
    longest = F.when(F.col("active_days").isNull(), span_len).otherwise(
        F.greatest(F.coalesce("_gap", F.lit(0)), F.date_diff("_first", lo),
                   F.date_diff(hi, "_last")))
    return joined.select(
        "station_id",
        active_days.cast("int").alias("active_days"),
        (span_len - active_days).cast("int").alias("idle_days"),
        longest.cast("int").alias("longest_idle"))


def first_last_departure_daily(trips: DataFrame) -> DataFrame:
    """First and last departure time and the departures per station per day."""
    deps = trips.where(F.col("start_station_id").isNotNull() & F.col("start_ts").isNotNull())
    return (deps.groupBy(F.col("start_station_id").alias("station_id"),
                         F.to_date("start_ts").alias("date"))
            .agg(F.min("start_ts").alias("first_departure"),
                 F.max("start_ts").alias("last_departure"),
                 F.count(F.lit(1)).alias("departures")))


def docks_without_trips(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Docking stations that no trip starts or ends at, one row per station id."""
    used = (trips.select(F.explode(F.array("start_station_id", "end_station_id")).alias("id"))
            .where(F.col("id").isNotNull()).distinct())
    unused = stations.join(used, "id", "left_anti")
    first = F.min(F.struct("location", "district", "lat", "lng")).alias("_row")
    return (unused.groupBy("id").agg(first)
            .select("id", "_row.district", "_row.location", "_row.lat", "_row.lng"))


def station_rebalancing_need(trips: DataFrame) -> DataFrame:
    """Typical daily departures, arrivals and net flow per station and hour of day.

    Averages run over every date of the span (earliest to latest dated item),
    days without trips counting as 0, so a negative ``avg_net`` marks an hour
    in which the station usually loses bikes and needs refilling before it.
    """
    items = trip_items(trips)
    counts = keep_small(
        items.groupBy("station_id", F.hour("ts").alias("hour"))
        .agg(F.count_if("is_departure").alias("departures"),
             F.count_if(~F.col("is_departure")).alias("arrivals"),
             F.min("date").alias("_lo"), F.max("date").alias("_hi")))
    span = counts.agg(F.struct(F.min("_lo").alias("lo"), F.max("_hi").alias("hi"))).scalar()
    days = F.date_diff(span.getField("hi"), span.getField("lo")) + 1
    return counts.select(
        "station_id", "hour", (F.col("departures") / days).alias("avg_departures"),
        (F.col("arrivals") / days).alias("avg_arrivals"),
        ((F.col("arrivals") - F.col("departures")) / days).alias("avg_net"))
