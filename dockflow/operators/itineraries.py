"""Chains of stations that many bikes pass through one after another."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockflow.session import RoundStore


def bike_paths(rentals: DataFrame) -> DataFrame:
    """The stations each bike stood at, numbered in order: ``bike_id, place, station_id``.

    Each rental adds its start and its end station; unknown stations are skipped, and a
    station that directly follows itself counts once. Moves by staff show as the next
    rental's start.
    """
    stops = rentals.where(F.col("bike_id").isNotNull()).select(
        "bike_id", "start_ts", "rental_id", F.posexplode(F.array("start_station_id", "end_station_id")).alias("side", "station_id"))
    in_order = Window.partitionBy("bike_id").orderBy("start_ts", "rental_id", "side")
    known = stops.where(F.col("station_id").isNotNull()).withColumn("previous", F.lag("station_id").over(in_order))
    return (known.where(~F.col("station_id").eqNullSafe(F.col("previous")))
            .select("bike_id", F.row_number().over(in_order).alias("place"), "station_id"))


def bike_itineraries(rentals: DataFrame, least_share: float = 0.001) -> DataFrame:
    """Chains of two or more stations in the paths of at least ``least_share`` of all bikes.

    A chain can only be that frequent if both its parts without the last and without the
    first station are, so each round extends the places where two frequent chains overlap,
    and the rest of the paths drops out. A bike counts once for a chain.
    """
    spark = rentals.sparkSession
    places = RoundStore(spark, "bike-paths").save(bike_paths(rentals))
    bikes = places.select("bike_id").distinct().count()
    # In whole bikes, so that rounding in the share can't turn a chain away.
    least = max(1, -(-round(bikes * least_share * 10 ** 6) // 10 ** 6))
    chains = places.select("bike_id", "place", F.array("station_id").alias("stations"))
    along = Window.partitionBy("bike_id").orderBy("place")
    store, found = RoundStore(spark, "bike-chains"), []
    while True:
        follower = F.lead(F.struct("place", "stations")).over(along)
        longer = (chains.withColumn("next", follower).where(F.col("next.place") == F.col("place") + 1)
                  .select("bike_id", "place", F.concat("stations", F.slice("next.stations", -1, 1)).alias("stations")))
        counted = longer.select("stations", "bike_id").distinct().groupBy("stations").agg(F.count(F.lit(1)).alias("bikes"))
        frequent = RoundStore(spark, "frequent-chains").save(counted.where(F.col("bikes") >= least))
        if found and frequent.isEmpty():
            return reduce(DataFrame.unionByName, found)
        found.append(frequent)
        chains = store.save(longer.join(frequent.select("stations"), "stations", "left_semi"))
