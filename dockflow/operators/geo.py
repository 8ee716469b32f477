"""Positions of stations and weather sites, and spatial lookups between them."""

from __future__ import annotations


from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.functions.columns import EARTH_RADIUS_M, haversine_m
from dockflow.operators.stations import station_positions


def site_positions(sites: DataFrame) -> DataFrame:
    """One position per weather site: mean coordinates of its rows that have both."""
    return (sites.where(F.col("high_prcn_lat").isNotNull() & F.col("high_prcn_lon").isNotNull())
            .groupBy("src_id")
            .agg(F.avg("high_prcn_lat").alias("lat"), F.avg("high_prcn_lon").alias("lng")))


def _cells(df: DataFrame, size: float) -> DataFrame:
    return df.withColumns({"ci": F.floor(F.col("lat") / size),
                           "cj": F.floor(F.col("lng") / size)})


def _safe_radius_m(size: float) -> F.Column:
    """Distance below which no point outside the 3x3 block of cells can lie.

    A point beyond the block differs in latitude by at least ``dlat`` (so lies at
    least ``R * dlat`` away) or in longitude by at least ``dlng``, which puts it
    beyond a meridian plane at least ``R * asin(cos(lat) * sin(dlng))`` away.
    """
    lat, lng = F.col("lat"), F.col("lng")
    dlat = F.least(lat - (F.col("ci") - 1) * size, (F.col("ci") + 2) * size - lat)
    dlng = F.least(lng - (F.col("cj") - 1) * size, (F.col("cj") + 2) * size - lng, F.lit(90.0))
    by_lat = F.radians(dlat) * EARTH_RADIUS_M
    by_lng = F.asin(F.cos(F.radians(lat)) * F.sin(F.radians(dlng))) * EARTH_RADIUS_M
    return F.least(by_lat, by_lng)


def nearest_points(points: DataFrame, targets: DataFrame, start_size: float = 0.125,
                   max_size: float = 256.0) -> DataFrame:
    """For every point ``(key, lat, lng)`` the nearest target ``(target, lat, lng)``.

    Exact search on a hierarchy of square grids. At each level a point is
    compared only with the targets in its own cell and the eight around it; the
    best of them is final when it is closer than any target outside those cells
    can be. Points left open move to a grid twice as coarse. The coarsest grid's
    nine cells cover the globe, so every point ends with its true nearest
    target; ties go to the smaller target key. No step pairs every point with
    every target. Targets also stand a full turn further on, so that neighbours
    across the 180th meridian meet.
    """
    turned = F.when(F.col("lng") < 0, F.col("lng") + 360).otherwise(F.col("lng") - 360)
    targets = targets.select("target", "lat", F.explode(F.array("lng", turned)).alias("lng"))
    offsets = F.array(*[F.struct(F.lit(di).alias("di"), F.lit(dj).alias("dj"))
                        for di in (-1, 0, 1) for dj in (-1, 0, 1)])
    open_points = points
    found = []
    size = start_size
    while True:
        last = size >= max_size
        p = _cells(open_points, size).withColumn("_radius", _safe_radius_m(size))
        probes = p.select("key", "lat", "lng", "_radius", F.inline(offsets),
                          "ci", "cj").select(
            "key", F.col("lat").alias("_plat"), F.col("lng").alias("_plng"), "_radius",
            (F.col("ci") + F.col("di")).alias("ci"), (F.col("cj") + F.col("dj")).alias("cj"))
        t = _cells(targets, size).select("target", F.col("lat").alias("_tlat"),
                                         F.col("lng").alias("_tlng"), "ci", "cj")
        cand = probes.join(t, ["ci", "cj"]).select(
            "key", "_radius", haversine_m("_plat", "_plng", "_tlat", "_tlng").alias("d"),
            "target")
        best = (cand.groupBy("key").agg(F.min(F.struct("d", "target")).alias("b"),
                                        F.first("_radius").alias("_radius"))
                .select("key", "b.d", "b.target", "_radius"))
        done = best if last else best.where(F.col("d") < F.col("_radius"))
        found.append(done.select("key", "target", "d"))
        if last:
            break
        open_points = open_points.join(done.select("key"), "key", "left_anti")
        if open_points.isEmpty():
            break
        size *= 2
    out = found[0]
    for extra in found[1:]:
        out = out.unionByName(extra)
    return out


def nearest_site_per_dock(stations: DataFrame, sites: DataFrame) -> DataFrame:
    """The closest weather site to every docking station, with its distance in km."""
    pts = station_positions(stations).select(F.col("station_id").alias("key"), "lat", "lng")
    tgt = site_positions(sites).select(F.col("src_id").alias("target"), "lat", "lng")
    near = nearest_points(pts, tgt)
    return near.select(F.col("key").alias("station_id"), F.col("target").alias("src_id"),
                       (F.col("d") / 1000).alias("distance_km"))


def sites_near_docks(sites: DataFrame, stations: DataFrame, margin: float = 0.25) -> DataFrame:
    """Weather sites inside the stations' bounding box widened by ``margin`` degrees."""
    box = stations.agg(F.struct(
        (F.min("lat") - margin).alias("lo_lat"), (F.max("lat") + margin).alias("hi_lat"),
        (F.min("lng") - margin).alias("lo_lng"), (F.max("lng") + margin).alias("hi_lng"))).scalar()
    lo_lat, hi_lat = box.getField("lo_lat"), box.getField("hi_lat")
    lo_lng, hi_lng = box.getField("lo_lng"), box.getField("hi_lng")
    pos = site_positions(sites).where(F.col("lat").between(lo_lat, hi_lat)
                                      & F.col("lng").between(lo_lng, hi_lng))
    names = sites.groupBy("src_id").agg(F.min("src_name").alias("src_name"))
    return pos.join(names, "src_id").select("src_id", "src_name", "lat", "lng")


