"""The station network: PageRank and communities of stations that trade trips.

Both are iterative. Each round is a join of the edge list with the current
per-station values and a grouped sum; its result is written as a table below
the session's checkpoint folder and read back, which cuts the lineage, keeps
every round's plan the same size and survives the loss of executors. The edge list has one row per station pair, so its size is
bounded by the station count, not by the trips.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.operators.routes import od_pair_counts
from dockflow.session import RoundStore


def trip_edges(trips: DataFrame) -> DataFrame:
    """Directed edges ``(src, dst, w)`` between different stations, weighted by trips."""
    pairs = od_pair_counts(trips).where(F.col("start_station_id") != F.col("end_station_id"))
    return pairs.select(F.col("start_station_id").alias("src"),
                        F.col("end_station_id").alias("dst"),
                        F.col("trips").cast("double").alias("w"))


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-10,
             max_iter: int = 300) -> DataFrame:
    """Weighted PageRank ``(station_id, rank)``; ranks sum to 1.

    Rank that would leave a station without outgoing edges is spread evenly
    over all stations. Iterates until no rank moves by more than ``tol``
    relative to itself, and fails if that takes more than ``max_iter`` rounds.
    """
    store = RoundStore(edges.sparkSession, "pagerank")
    edges = store.save(edges)
    out_w = edges.groupBy("src").agg(F.sum("w").alias("out_w"))
    norm = (edges.join(out_w, "src")
            .select("src", "dst", (F.col("w") / F.col("out_w")).alias("p")))
    norm = RoundStore(edges.sparkSession, "pagerank-edges").save(norm)
    nodes = (edges.select(F.col("src").alias("station_id"))
             .union(edges.select(F.col("dst").alias("station_id"))).distinct()
             .join(out_w.select(F.col("src").alias("station_id"),
                                F.lit(True).alias("has_out")), "station_id", "left")
             .select("station_id", F.coalesce("has_out", F.lit(False)).alias("has_out")))
    nodes = store.save(nodes)
    n = nodes.count()
    if n == 0:
        return nodes.select("station_id", F.lit(0.0).alias("rank"))
    ranks = store.save(nodes.select("station_id", "has_out", F.lit(1.0 / n).alias("rank")))
    for _ in range(max_iter):
        dangling = ranks.where(~F.col("has_out")).agg(F.sum("rank")).scalar()
        contrib = (norm.join(ranks.select(F.col("station_id").alias("src"), "rank"), "src")
                   .groupBy(F.col("dst").alias("station_id"))
                   .agg(F.sum(F.col("p") * F.col("rank")).alias("c")))
        new_rank = ((1 - damping) / n
                    + damping * (F.coalesce("c", F.lit(0.0))
                                 + F.coalesce(dangling, F.lit(0.0)) / n))
        nxt = (ranks.join(contrib, "station_id", "left")
               .select("station_id", "has_out", new_rank.alias("rank"),
                       (F.abs(new_rank - F.col("rank")) / new_rank).alias("_delta")))
        nxt = store.save(nxt)
        moved = nxt.agg(F.max("_delta")).first()[0]
        ranks = nxt.drop("_delta")
        if moved is None or moved < tol:
            return ranks.select("station_id", "rank")
    raise RuntimeError(f"PageRank did not settle in {max_iter} rounds")


def label_propagation(edges: DataFrame) -> DataFrame:
    """Communities by modularity-aware label propagation on the undirected trip network.

    Every station starts in its own community. In each round, half of the
    stations (alternating by a hash of the id, so neighbours do not swap back
    and forth) move to the neighbouring community with the largest modularity
    gain ``k_in(C) - tot(C) * k / 2m``: the trips it trades with C, less what a
    random network with the same station totals would give. The penalty on a
    community's total keeps one hub from absorbing the whole network. A
    station only moves for a strictly better gain; ties go to the smaller
    label. Stops once both halves have had a turn without a rise in modularity, and
    returns the labels with the highest.
    """
    store = RoundStore(edges.sparkSession, "communities")
    und = RoundStore(edges.sparkSession, "communities-edges").save(
        edges.select("src", "dst", "w")
        .union(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "w"))
        .groupBy("src", "dst").agg(F.sum("w").alias("w")))
    strength = und.groupBy(F.col("src").alias("station_id")).agg(F.sum("w").alias("k"))
    two_m = float(und.agg(F.sum("w")).first()[0] or 0.0)
    labels = store.save(strength.select("station_id", "k", F.col("station_id").alias("label")))

    def modularity(labels: DataFrame) -> float:
        ends = labels.select("station_id", "label")
        inside = (und.join(ends.toDF("src", "a"), "src").join(ends.toDF("dst", "b"), "dst")
                  .where("a = b").agg(F.sum("w")).first()[0] or 0.0)
        totals = labels.groupBy("label").agg(F.sum("k").alias("t"))
        expected = totals.agg(F.sum(F.col("t") * F.col("t"))).first()[0] or 0.0
        return inside / two_m - expected / two_m ** 2 if two_m else 0.0

    kept = RoundStore(edges.sparkSession, "communities-best")
    best_labels, highest, stale = labels, modularity(labels), 0
    for round_no in itertools.count():
        tot = labels.groupBy("label").agg(F.sum("k").alias("tot"))
        votes = (und.join(labels.select(F.col("station_id").alias("dst"), "label"), "dst")
                 .groupBy(F.col("src").alias("station_id"), "label")
                 .agg(F.sum("w").alias("k_in")))
        cur = labels.select("station_id", "k", F.col("label").alias("current"))
        gain = F.col("k_in") - (F.col("tot") - F.when(F.col("label") == F.col("current"),
                                                      F.col("k")).otherwise(0.0)) \
            * F.col("k") / two_m
        scored = (votes.join(tot, "label").join(cur, "station_id")
                  .select("station_id", "label", "current", gain.alias("gain")))
        stay = (scored.where(F.col("label") == F.col("current"))
                .select("station_id", F.col("gain").alias("stay_gain")))
        best = (scored.groupBy("station_id")
                .agg(F.min(F.struct((-F.col("gain")).alias("g"), "label")).alias("_b"))
                .select("station_id", (-F.col("_b.g")).alias("best_gain"),
                        F.col("_b.label").alias("best")))
        own_tot = labels.join(tot, "label").select(
            "station_id", (-(F.col("tot") - F.col("k")) * F.col("k") / two_m).alias("alone"))
        turn = (F.xxhash64("station_id") % 2 + 2) % 2 == round_no % 2
        moved = (labels.join(best, "station_id", "left").join(stay, "station_id", "left")
                 .join(own_tot, "station_id", "left"))
        stay_gain = F.coalesce("stay_gain", "alone")
        move = turn & F.col("best").isNotNull() & (F.col("best_gain") > stay_gain + 1e-12)
        nxt = moved.select("station_id", "k",
                           F.when(move, F.col("best")).otherwise(F.col("label")).alias("label"))
        labels = store.save(nxt)
        reached = modularity(labels)
        if reached > highest + 1e-9:
            best_labels, highest, stale = kept.save(labels), reached, 0
        else:
            stale += 1
        if stale >= 2:
            break
    labels = best_labels
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("community_size"))
    return labels.join(sizes, "label").select(
        "station_id", F.col("label").alias("community"), "community_size")


def station_pagerank(trips: DataFrame) -> DataFrame:
    """PageRank of stations in the network of trips between different stations."""
    return pagerank(trip_edges(trips))


def flow_communities(trips: DataFrame) -> DataFrame:
    """Communities of stations that trade many trips among themselves."""
    return label_propagation(trip_edges(trips))
