"""Least-distance van plans that give stations back what a day took from them."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.functions.columns import haversine_m
from dockflow.operators.activity import station_daily_totals
from dockflow.operators.stations import station_positions


def cheapest_transport(cost: np.ndarray, supply: np.ndarray, room: np.ndarray) -> np.ndarray:
    """Amounts from each row to each column that move all supply at the least total cost.

    There must be room for all supply. Each row in turn sends its supply along the cheapest
    path that still exists, which may take over a column from another row and send that
    row's amount elsewhere; prices on rows and columns keep every path's cost at or above 0.
    """
    rows, columns = cost.shape
    moved = np.zeros((rows, columns), np.int64)
    row_price, column_price = np.zeros(rows), np.zeros(columns)
    room = room.astype(np.int64).copy()
    for row in range(rows):
        need = int(supply[row])
        while need:
            far, via = np.full(columns, np.inf), np.full(columns, -1)
            entered, reached = np.full(rows, -2), np.zeros(rows)
            done = np.zeros(columns, bool)
            entered[row] = -1
            new, distance = [row], 0.0
            while True:
                for r in new:
                    offer = distance + cost[r] - row_price[r] - column_price
                    closer = (offer < far) & ~done
                    far[closer], via[closer] = offer[closer], r
                column = int(np.where(done, np.inf, far).argmin())
                distance, done[column] = far[column], True
                if room[column]:
                    break
                new = np.flatnonzero((moved[:, column] > 0) & (entered == -2))
                entered[new], reached[new] = column, distance
            seen = entered != -2
            row_price[seen] += distance - reached[seen]
            column_price[done] += far[done] - distance
            path, r = [(via[column], column)], via[column]
            while entered[r] >= 0:
                path += [(r, entered[r]), (via[entered[r]], entered[r])]
                r = via[entered[r]]
            amount = min([need, int(room[column]), *(int(moved[step]) for step in path[1::2])])
            for i, step in enumerate(path):
                moved[step] += -amount if i % 2 else amount
            need -= amount
            room[column] -= amount
    return moved


def _metres(a: pd.DataFrame, b: pd.DataFrame) -> np.ndarray:
    lat_a, lat_b = np.radians(a["lat"].to_numpy())[:, None], np.radians(b["lat"].to_numpy())
    across = np.radians(b["lng"].to_numpy()) - np.radians(a["lng"].to_numpy())[:, None]
    h = np.sin((lat_b - lat_a) / 2) ** 2 + np.cos(lat_a) * np.cos(lat_b) * np.sin(across / 2) ** 2
    return 2 * 6371000.0 * np.arcsin(np.minimum(1, np.sqrt(h)))


def _plan_of_a_day(day: pd.DataFrame) -> pd.DataFrame:
    day = day.sort_values("station_id")
    full, empty = day[day["net_flow"] > 0], day[day["net_flow"] < 0]
    surplus, shortage = full["net_flow"].to_numpy(), -empty["net_flow"].to_numpy()
    cost = _metres(full, empty)
    # The side with fewer bikes is served in full.
    if surplus.sum() <= shortage.sum():
        moved = cheapest_transport(cost, surplus, shortage)
    else:
        moved = cheapest_transport(cost.T, shortage, surplus).T
    i, j = np.nonzero(moved)
    a, b = full.iloc[i], empty.iloc[j]
    return pd.DataFrame({"date": day["date"].iloc[0], "from_station": a["station_id"].to_numpy(), "to_station": b["station_id"].to_numpy(),
                         "bikes": moved[i, j], "from_lat": a["lat"].to_numpy(), "from_lng": a["lng"].to_numpy(),
                         "to_lat": b["lat"].to_numpy(), "to_lng": b["lng"].to_numpy()})


def rebalancing_plan(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Per date, how many bikes to carry from which station to which, over the least distance.

    Stations with more arrivals than departures give bikes to those with fewer, up to their
    own surplus or shortage, until the smaller of the two totals is used up. Stations
    without a position take no part. Each date is planned on its own from one row a
    station, so its size follows the station list, whatever the number of trips.
    """
    flows = station_daily_totals(trips).where("net_flow != 0").join(station_positions(stations), "station_id")
    # The rows are few but the planning is not, so adaptive execution must not merge the tasks.
    tasks = int(trips.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    days = flows.select("date", "station_id", "net_flow", "lat", "lng").repartition(tasks, "date")
    plans = days.groupBy("date").applyInPandas(
        _plan_of_a_day, "date date, from_station long, to_station long, bikes long, "
        "from_lat double, from_lng double, to_lat double, to_lng double")
    return plans.select("date", "from_station", "to_station", "bikes",
                        haversine_m("from_lat", "from_lng", "to_lat", "to_lng").alias("distance_m"))
