"""Lasting changes of a station's share of all departures."""

from __future__ import annotations

from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.operators.activity import daily_departures
from dockflow.session import keep_small


def best_split(own: np.ndarray, network: np.ndarray) -> tuple[int, float]:
    """Where to split a stretch of days so that the shares before and after differ most.

    Returns the length of the earlier part and twice the log-likelihood gained by a share of
    its own for each part. Scores within 1e-9 are equal; the earliest split wins.
    """
    if len(own) < 2:
        return 0, -np.inf
    share = own.sum() / network.sum()
    score = np.zeros(len(own) - 1)
    for n, total in ((np.cumsum(own)[:-1], np.cumsum(network)[:-1]), (np.cumsum(own[::-1])[-2::-1], np.cumsum(network[::-1])[-2::-1])):
        score += 2 * np.where(n > 0, n * np.log(np.maximum(n, 1) / total / share), 0)
    first = int(np.flatnonzero(score >= score.max() - 1e-9)[0])
    return first + 1, float(score[first])


def _stretches(days: pd.DataFrame, dates: np.ndarray, network: np.ndarray, least: float) -> pd.DataFrame:
    own = np.zeros(len(dates), np.int64)
    own[np.searchsorted(dates, days["day"].to_numpy())] = days["departures"].to_numpy()
    rows, waiting = [], [(0, len(dates))]
    while waiting:
        start, end = waiting.pop()
        length, score = best_split(own[start:end], network[start:end]) if own[start:end].any() else (0, -np.inf)
        if score >= least:
            waiting += [(start, start + length), (start + length, end)]
        else:
            n = int(own[start:end].sum())
            rows.append((days["station_id"].iloc[0], dates[start], dates[end - 1], n, n / network[start:end].sum()))
    return pd.DataFrame(rows, columns=["station_id", "from_day", "to_day", "departures", "share"])


def demand_shifts(trips: DataFrame, least_score: float = 20.0) -> DataFrame:
    """Stretches of dates over which a station's share of all departures stayed the same.

    Comparing shares leaves out whatever the season does to the whole network. A stretch is
    split where that explains its departures best, if the score reaches ``least_score``, and
    its parts are treated the same way. A station without lasting changes has one row.
    Stations are handled apart, each with one row a date.
    """
    daily = keep_small(daily_departures(trips).withColumn("day", F.unix_date("date")))
    # One row per date of the calendar.
    network = sorted(map(tuple, daily.groupBy("day").agg(F.sum("departures")).collect()))
    dates, totals = np.array(network, np.int64).reshape(-1, 2).T
    split = partial(_stretches, dates=dates, network=totals, least=least_score)
    found = daily.select("station_id", "day", "departures").groupBy("station_id").applyInPandas(
        lambda days: split(days), "station_id long, from_day int, to_day int, departures long, share double")
    return found.select("station_id", F.date_from_unix_date("from_day").alias("from_date"),
                        F.date_from_unix_date("to_day").alias("to_date"), "departures", "share")
