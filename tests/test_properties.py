"""Property checks: time parsing against Python's calendar, and count invariants."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from dockflow.functions.columns import parse_report_time, parse_trip_time
from dockflow.operators import trips as tr


texts = st.tuples(st.integers(1, 31), st.integers(1, 12), st.integers(1990, 2030),
                  st.integers(0, 25), st.integers(0, 59), st.one_of(st.none(), st.integers(0, 61)),
                  st.booleans(), st.booleans())


@settings(max_examples=1, deadline=None)
@given(st.lists(texts, min_size=200, max_size=200))
def test_trip_times_follow_the_calendar(spark, cases):
    rows, expected = [], []
    for d, m, y, h, mi, s, pad_day, pad_hour in cases:
        day = f"{d:02d}" if pad_day else str(d)
        hour = f"{h:02d}" if pad_hour else str(h)
        text = f"{day}/{m}/{y} {hour}:{mi:02d}" + ("" if s is None else f":{s:02d}")
        rows.append((text,))
        ok = h < 24 and (s is None or s < 60)
        try:
            expected.append(dt.datetime(y, m, d, h, mi) if ok else None)
        except ValueError:
            expected.append(None)
    df = spark.createDataFrame(rows, "t string")
    got = [r.p for r in df.select(parse_trip_time("t").alias("p")).collect()]
    assert got == expected


@settings(max_examples=1, deadline=None)
@given(st.lists(st.tuples(st.integers(1990, 2030), st.integers(1, 12), st.integers(1, 31),
                          st.integers(0, 23), st.integers(0, 59)), min_size=100, max_size=100))
def test_report_times_follow_the_calendar(spark, cases):
    rows, expected = [], []
    for y, m, d, h, mi in cases:
        rows.append((f" {y}-{m:02d}-{d:02d} {h:02d}:{mi:02d}",))
        try:
            expected.append(dt.datetime(y, m, d, h, mi))
        except ValueError:
            expected.append(None)
    df = spark.createDataFrame(rows, "t string")
    assert [r.p for r in df.select(parse_report_time("t").alias("p")).collect()] == expected


def test_flow_counts_sum_to_twice_the_trips(spark, odd_root):
    trips = tr.prepare_trips(spark.read.parquet(f"{odd_root}/journeys.parquet"))
    n = trips.count()
    flows = tr.directional_flows(trips)
    assert flows.agg({"trip_count": "sum"}).first()[0] == 2 * n
    dep = {(r.station_id, r.time): r.start_count for r in tr.departure_counts(trips).collect()}
    by_station = {}
    for r in flows.where("direction = 'departure'").collect():
        key = (r.station_id, r.time)
        by_station[key] = by_station.get(key, 0) + r.trip_count
    assert by_station == dep
