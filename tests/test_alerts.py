"""Overdue alerts come once, on time, and survive a restart."""

from __future__ import annotations

import datetime as dt
import time

from dockflow.streaming.alerts import RENTAL_EVENTS_SCHEMA, start_overdue_alerts

T = dt.datetime


def test_alerts_follow_the_streams_time(spark, tmp_dir):
    day = lambda d, h=8, m=0: T(2023, 5, d, h, m)
    # Made-up events; each list arrives as one file, and the job stops after some of them.
    files = [
        [(1, "start", day(1), 11, 5), (2, "start", day(1), 12, None), (3, "return", day(1, 9), 13, 6), (4, "start", day(1, 9), 14, 7)],
        [(1, "start", day(1, 9), 99, 9), (3, "start", day(1, 9), 13, 6), (5, "return", day(1, 10), 15, 8), (4, "return", day(2, 9), 14, 7)],
        [(2, "start", day(2, 9, 1), 12, 1)],
        [(6, "start", day(3), 16, 2), (6, "start", day(3), 10, None), (2, "return", day(3), 12, 1), (None, "start", day(3), 1, 1), (7, "start", None, 1, 1)],
        [(8, "start", day(4), 18, 3)], [(8, "start", day(4, 8, 1), 18, 3)]]
    want = [set(), {(1, 11, 5, day(1), day(2)), (2, 12, None, day(1), day(2))}, set(), set(), set(), {(6, 10, 2, day(3), day(4))}]
    seen: set = set()
    for n, (events, new) in enumerate(zip(files, want)):
        spark.createDataFrame(events, RENTAL_EVENTS_SCHEMA).coalesce(1).write.mode("append").parquet(f"{tmp_dir}/in")
        start_overdue_alerts(spark, f"{tmp_dir}/in", f"{tmp_dir}/out", f"{tmp_dir}/state").awaitTermination()
        rows = [tuple(r) for r in spark.read.parquet(f"{tmp_dir}/out").collect()] if n else []
        assert len(rows) == len(set(rows)) and set(rows) - seen == new, n
        seen |= new


def test_many_rentals_are_followed_together(spark, tmp_dir):
    # Made-up events: 150,000 bikes leave within an hour, and every tenth never comes back.
    rentals = spark.range(150_000).selectExpr("id AS rental_id", "timestamp_ntz'2023-05-01 08:00:00' + make_dt_interval(0, 0, CAST(id % 60 AS INT)) AS at")
    starts = rentals.selectExpr("rental_id", "'start' AS kind", "at", "rental_id + 1 AS bike_id", "5L AS station_id")
    returns = rentals.where("rental_id % 10 > 0").selectExpr(
        "rental_id", "'return' AS kind", "at + INTERVAL '2' HOUR AS at", "rental_id + 1 AS bike_id", "6L AS station_id")
    end = spark.createDataFrame([(-1, "return", T(2023, 5, 3), 1, 1)], RENTAL_EVENTS_SCHEMA)
    for events in (starts, returns, end):
        events.coalesce(1).write.mode("append").parquet(f"{tmp_dir}/in")
    began = time.monotonic()
    start_overdue_alerts(spark, f"{tmp_dir}/in", f"{tmp_dir}/out", f"{tmp_dir}/state").awaitTermination()
    # Work done rental by rental takes minutes here.
    assert time.monotonic() - began < 60
    alerts = spark.read.parquet(f"{tmp_dir}/out")
    assert alerts.count() == alerts.select("rental_id").distinct().count() == 15_000
    assert alerts.where("rental_id % 10 = 0 AND bike_id = rental_id + 1 AND station_id = 5 AND due_at = started_at + INTERVAL '1' DAY").count() == 15_000
