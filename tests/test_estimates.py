"""Approximate, sampled, iterative and trained queries, checked against exact
brute-force results over the small tables, stated error bounds and held-out data."""

from __future__ import annotations

import math

import numpy as np
import pytest
from dockflow.plans.demand_analysis import HOURLY_DEMAND_WEATHER_SQL
from dockflow.plans.trip_analysis import OD_PAIR_COUNTS_SQL

FOLDERS = ["sf0.001", "odd"]


def _power_iteration(edges, damping=0.85):
    nodes = sorted({a for a, _, _ in edges} | {b for _, b, _ in edges})
    idx = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    out = np.zeros(n)
    for a, _, w in edges:
        out[idx[a]] += w
    rank = np.full(n, 1.0 / n)
    for _ in range(1000):
        nxt = np.zeros(n)
        for a, b, w in edges:
            nxt[idx[b]] += rank[idx[a]] * w / out[idx[a]]
        dangling = rank[out == 0].sum()
        nxt = (1 - damping) / n + damping * (nxt + dangling / n)
        if np.abs(nxt - rank).max() < 1e-15:
            break
        rank = nxt
    return dict(zip(nodes, nxt))


def test_nearest_points_across_the_180th_meridian(spark):
    from dockflow.operators.geo import nearest_points
    points = spark.createDataFrame([(1, -17.0, 179.9), (2, -17.0, -179.9), (3, 51.5, -0.1)], "key int, lat double, lng double")
    targets = spark.createDataFrame(
        [(1, -17.0, -179.95), (2, -17.0, 179.5), (3, 51.0, 0.3)], "target int, lat double, lng double")
    assert {r.key: r.target for r in nearest_points(points, targets).collect()} == {1: 1, 2: 1, 3: 3}


class Seen(Exception):
    """Ends a training once its input has been looked at."""
