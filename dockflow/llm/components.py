"""Connected components of a link table."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.session import RoundStore


def merge(parents: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Join the sets that hold ``left[i]`` and ``right[i]``; each set's least index leads it."""
    while True:
        a, b = parents[left], parents[right]
        apart = a != b
        if not apart.any():
            return parents
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        np.minimum.at(parents, np.maximum(a, b), np.minimum(a, b))
        while True:
            above = parents[parents]
            if (above == parents).all():
                break
            parents = above


def connected_components(links: DataFrame) -> DataFrame:
    """``(id, component)`` for each id that ``links(a, b)`` joins to another one.

    ``component`` is the least id within reach. Alternating star steps hook every node
    to the least neighbour until nothing changes; a step moves each link once, so a
    node with very many links costs no more than they do. Every round is written to
    the shared checkpoint folder. Links with a null end or to the same id are ignored.
    """
    store = RoundStore(links.sparkSession, "components")
    links = store.save(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                       .where("a IS NOT NULL AND b IS NOT NULL AND a <> b").distinct())
    state = None
    while True:
        both = links.union(links.select("b", "a"))
        low = both.groupBy("a").agg(F.least(F.min("b"), "a").alias("low"))
        large = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a")
        links = store.save(
            small.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
            .union(low).distinct())
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct())
        state = now
