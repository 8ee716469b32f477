"""Repaired, completed and joined tables on hand-worked rows."""

from __future__ import annotations

import bisect
import datetime as dt
import random

from pyspark.sql import functions as F

from dockflow.operators import curated, weather_gaps
from dockflow.operators.repairs import repair_journeys
from dockflow.operators.trips import prepare_trips
from dockflow.plans import prepared_tables
from dockflow.sources.tables import Tables

T = dt.datetime


def _weather(spark, rows: list[tuple]):
    return spark.createDataFrame([tuple(None if v is None else f" {v}" for v in r) for r in rows],
                                 "src_id string, ob_time string, version_num string, air_temperature string, wind_speed string")


def test_gaps_take_the_nearest_site_with_a_value(spark):
    weather = _weather(spark, [
        ("708", "2023-01-01 00:00", 0, "5.0", "4"), ("708", "2023-01-01 00:00", 1, "", "6"), ("1", "2023-01-01 00:00", 0, "9", "9"),
        ("708", "2023-01-01 01:00", 0, "", "3"), ("2", "2023-01-01 01:00", 0, "7", "1"), ("1", "2023-01-01 01:00", 0, "n/a", "2"),
        # Sites 2 and 3 are equally far; site 4 has no position.
        ("3", "2023-01-01 02:00", 0, "1", ""), ("2", "2023-01-01 02:00", 0, "2", ""), ("2", "2023-01-01 02:00", 0, "4", ""),
        ("4", "2023-01-01 03:00", 0, "8", "8"), (None, "2023-01-01 04:00", 0, "8", "8"), ("1", "2023-01-01 05:50", 0, "8", "8")])
    rain = spark.createDataFrame([(" 1", " 2023-01-01 02:00", " 0", " SREW", " 0.2"), (" 708", " 2023-01-01 02:00", " 0", " OTHER", " 9")],
                                 "src_id string, ob_end_time string, version_num string, met_domain_name string, prcp_amt string")
    sites = spark.createDataFrame([(708, 51.0, 0.0), (1, 51.1, 0.0), (2, 52.0, 0.0), (3, 52.0, 0.0), (4, None, None)],
                                  "src_id int, high_prcn_lat double, high_prcn_lon double")
    got = {r.hour.hour: tuple(r)[1:] for r in weather_gaps.weather_gaps_filled(weather, rain, sites).collect()}
    assert got == {0: (5.0, "708", 6.0, "708", None, None), 1: (7.0, "2", 3.0, "708", 0.2, "1"),
                   2: (3.0, "2", None, None, None, None), 3: (None,) * 6}


def test_latest_before_equals_a_search(spark):
    rng = random.Random(4)
    minute = lambda: T(2023, 1, 1) + dt.timedelta(minutes=rng.randrange(20_000))
    events = sorted({minute() for _ in range(60)})
    # Two empty weeks before the last times, and times before the first event.
    times = [minute() for _ in range(400)] + events[:5] + [T(2022, 12, 1), T(2023, 2, 20), None]
    found = curated.latest_before(spark.createDataFrame([(t,) for t in times], "at timestamp_ntz"),
                                  spark.createDataFrame([(t, i) for i, t in enumerate(events)], "at timestamp_ntz, n int"), "at")
    got = {r["at"]: r.found and r.found.n for r in found.collect()}
    assert got == {t: bisect.bisect_right(events, t) - 1 if t >= events[0] else None for t in times if t}


def test_audit_accounts_for_every_line_and_rental(spark, odd_root):
    raw = Tables(spark, odd_root).journeys
    audit = prepared_tables.export_file_audit(spark, odd_root).collect()
    assert sum(r.lines for r in audit) == raw.count()
    assert sum(r.rentals - r.rentals_seen_before for r in audit) == raw.select("rental_id").distinct().count()


def test_tables_are_written_by_time(spark, odd_root, tmp_dir):
    for name, column in (("weather_gaps_filled", "hour"), ("station_hour_features", "hour"), ("rentals_curated", "start_ts")):
        counts = {getattr(prepared_tables, name)(spark, odd_root, f"{tmp_dir}/{name}").count() for _ in range(2)}
        assert len(counts) == 1 and 0 not in counts
        stored = spark.read.parquet(f"{tmp_dir}/{name}")
        assert stored.where((F.year(column) != F.col("year")) | (F.month(column) != F.col("month"))).isEmpty()
