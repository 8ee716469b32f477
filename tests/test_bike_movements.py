"""Van plans, itineraries, demand shifts and period counts against brute force."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random

import numpy as np

from dockflow.operators import shifts
from dockflow.operators.curated import latest_rental_lines
from dockflow.operators.itineraries import bike_itineraries
from dockflow.operators.quality import annotate_journeys, valid_journeys
from dockflow.operators.rebalancing import cheapest_transport
from dockflow.operators.trips import prepare_trips
from dockflow.plans import bike_days_store, bike_movements, trip_analysis
from dockflow.sources.tables import Tables

T = dt.datetime


def test_transport_costs_no_more_than_any_other_plan():
    rng = np.random.default_rng(6)
    for _ in range(200):
        supply, room = rng.integers(0, 4, rng.integers(1, 4)), rng.integers(0, 4, rng.integers(1, 5))
        if not 0 < supply.sum() <= min(room.sum(), 6):
            continue
        cost = rng.integers(0, 9, (len(supply), len(room))).astype(float)
        moved = cheapest_transport(cost, supply, room)
        assert (moved >= 0).all() and (moved.sum(axis=1) == supply).all() and (moved.sum(axis=0) <= room).all()
        units, places = np.repeat(np.arange(len(supply)), supply), np.repeat(np.arange(len(room)), room)
        least = min(cost[units, list(choice)].sum() for choice in set(itertools.permutations(places, len(units))))
        assert (moved * cost).sum() == least


def test_plans_balance_every_day(spark, small_root):
    plan = bike_movements.rebalancing_plan(spark, small_root).collect()
    net = {(r.date, r.station_id): r.net_flow for r in trip_analysis.station_daily_totals(spark, small_root).collect()}
    placed = {r.id for r in Tables(spark, small_root).docks.where("lat IS NOT NULL AND lng IS NOT NULL").collect()}
    given: dict = {}
    for r in plan:
        assert r.bikes > 0 and r.distance_m >= 0 and net[r.date, r.from_station] > 0 > net[r.date, r.to_station]
        for station, n in ((r.from_station, r.bikes), (r.to_station, -r.bikes)):
            given[r.date, station] = given.get((r.date, station), 0) + n
    totals: dict = {}
    for (date, station), n in net.items():
        if station in placed and n:
            assert abs(given.get((date, station), 0)) <= abs(n)
            day = totals.setdefault(date, [0, 0])
            day[n < 0] += abs(n)
    carried: dict = {}
    for r in plan:
        carried[r.date] = carried.get(r.date, 0) + r.bikes
    assert carried == {date: min(day) for date, day in totals.items() if min(day)}


def _trips(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, "bike_id long, rental_id long, start_ts timestamp_ntz, start_station_id long, end_station_id long")


def test_itineraries_equal_a_count_of_all_chains(spark):
    rng = random.Random(9)
    trips = [(rng.randrange(40), i, T(2023, 1, 1) + dt.timedelta(hours=rng.randrange(99)), rng.choice([1, 2, 3, 4, None]), rng.choice([1, 2, 3]))
             for i in range(200)] + [(99, 999, T(2023, 1, 1), None, None)]
    holders: dict = {}
    for bike in range(40):
        stops = [s for t in sorted((t for t in trips if t[0] == bike), key=lambda t: (t[2], t[1])) for s in t[3:] if s is not None]
        path = [s for s, _ in itertools.groupby(stops)]
        for i, j in itertools.combinations(range(len(path) + 1), 2):
            if j - i > 1:
                holders.setdefault(tuple(path[i:j]), set()).add(bike)
    bikes = len({t[0] for t in trips} - {99})
    want = {chain: len(b) for chain, b in holders.items() if len(b) >= 0.1 * bikes}
    got = {tuple(r.stations): r.bikes for r in bike_itineraries(_trips(spark, trips), 0.1).collect()}
    assert got == want and max(map(len, got)) > 2
    assert bike_itineraries(_trips(spark, trips[-1:])).count() == 0


def test_itineraries_of_a_table_keep_their_parts(spark, small_root):
    got = {tuple(r.stations): r.bikes for r in bike_movements.bike_itineraries(spark, small_root).collect()}
    assert got and all(got[part] >= n for chain, n in got.items() if len(chain) > 2 for part in (chain[1:], chain[:-1]))
    trips = latest_rental_lines(valid_journeys(annotate_journeys(Tables(spark, small_root).journeys)))
    assert trips.count() == trips.select("rental_id").distinct().count()


def test_planted_shifts_are_found_and_steady_stations_stay_whole(spark):
    rng = np.random.default_rng(1)
    rows = []
    for day in range(200):
        season = 2 if day < 100 else 1
        for station, mean in ((1, 10 if day < 60 else 3), (2, 10), (3, 20), (4, 0.05)):
            rows += [(station, T(2023, 1, 1) + dt.timedelta(days=day))] * int(rng.poisson(season * mean))
    got: dict = {}
    for r in shifts.demand_shifts(spark.createDataFrame(rows, "start_station_id long, start_ts timestamp_ntz")).orderBy("from_date").collect():
        got.setdefault(r.station_id, []).append(r)
    assert [len(got[s]) for s in (1, 4)] == [2, 1] and abs((got[1][1].from_date - dt.date(2023, 3, 2)).days) <= 2
    assert got[1][0].share > 2 * got[1][1].share
    for station, parts in got.items():
        assert sum(p.departures for p in parts) == sum(r[0] == station for r in rows)
        assert all((b.from_date - a.to_date).days == 1 for a, b in zip(parts, parts[1:]))


def test_best_split_equals_the_stated_score():
    rng = np.random.default_rng(3)
    for _ in range(50):
        own = rng.integers(0, 4, rng.integers(2, 9))
        network = own + rng.integers(1, 9, len(own))
        if not own.any():
            continue
        score = lambda k: 2 * sum(n * math.log(n / t / (own.sum() / network.sum())) for n, t in (
            (own[:k].sum(), network[:k].sum()), (own[k:].sum(), network[k:].sum())) if n)
        scores = [score(k) for k in range(1, len(own))]
        at, found = shifts.best_split(own, network)
        assert at == next(k for k, s in enumerate(scores, 1) if s >= max(scores) - 1e-9) and math.isclose(found, max(scores), abs_tol=1e-8)


def test_files_merge_into_the_period_counts(spark, small_root, tmp_dir):
    """Files in any order, one of them twice, give the same counts as all trips at once."""
    trips = prepare_trips(Tables(spark, small_root).journeys)
    names = sorted(r[0] for r in trips.select("extract_file").distinct().collect())
    parts = [names[20:], names[:10], names[10:20]]
    for n, part in [*enumerate(parts), (0, parts[0])]:
        bike_days_store.merge_bike_days(spark, trips.where(trips.extract_file.isin(part)), f"files {n}", tmp_dir)
    got = {(r.first_date, r.last_date): r.bikes for r in bike_days_store.bikes_in_all_periods(spark, tmp_dir).collect()}
    want = {(r.first_date, r.last_date): r.bikes for r in bike_movements.bikes_used_any_period(spark, small_root).collect()}
    assert got == want
    uses = {(r.bike_id, r.start_ts.date()) for r in trips.where("start_ts IS NOT NULL").select("bike_id", "start_ts").collect()}
    for first, last in ((dt.date(2023, 3, 1), dt.date(2023, 3, 31)), (dt.date(2022, 1, 1), dt.date(2022, 2, 1))):
        exact = len({bike for bike, day in uses if first <= day <= last})
        assert bike_days_store.bikes_in_period(spark, tmp_dir, first, last) == exact
