"""Strict parsing, repeatable samples and fresh results, on small made-up input."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import pytest

from dockflow.functions import columns as c
from dockflow.operators.graph import label_propagation, pagerank
from dockflow.plans import trip_analysis
from dockflow.sources.readers import read_trips


def _values(spark, column, texts):
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    return [r[0] for r in rows.orderBy("i").select(column("t")).collect()]


def test_numbers_are_decimal_text(spark):
    texts = [" 7.9", "-3", "7d", "0x1p3", "NaN", "Infinity", "1e3", ".5", "", None, "5\n"]
    assert _values(spark, c.to_number, texts) == [7.9, -3.0, None, None, None, None, None, 0.5, None, None, None]


def test_times_and_ids_have_the_stated_digits(spark):
    assert _values(spark, c.parse_trip_time, ["1/3/2023 7:05", "001/3/2023 007:05", "31/02/2023 10:00"]) == [
        dt.datetime(2023, 3, 1, 7, 5), None, None]
    assert _values(spark, c.parse_station_id, ["0361", "361\n", "n/a"]) == [361, None, None]


def test_time_bucket_drops_seconds(spark):
    time = spark.sql("SELECT timestamp_ntz'2023-03-01 23:46:31.5' AS t")
    assert time.select(c.time_bucket("t")).first()[0] == dt.datetime(2023, 3, 1, 23, 40)


def test_reordered_trip_header_fails_whatever_is_read(spark, tmp_dir):
    names = ["Rental Id", "Bike Id", "Duration", "End Date", "EndStation Id", "EndStation Name", "Start Date",
             "StartStation Id", "StartStation Name"]
    path = os.path.join(tmp_dir, "trips.csv")
    with open(path, "w", encoding="utf-8") as file:
        file.write(",".join(names) + "\n1,2,3,1/3/2023 7:05,4,a,1/3/2023 7:00,5,b\n")
    with pytest.raises(Exception, match="header"):
        read_trips(spark, path).select("start_station_id").collect()


def test_results_follow_a_growing_file(spark, small_root, tmp_dir):
    for name in os.listdir(small_root):
        if name != "journeys.parquet":
            shutil.copy(os.path.join(small_root, name), tmp_dir)
    journeys = spark.read.parquet(f"{small_root}/journeys.parquet")
    totals = []
    for n in (100, 1000):
        journeys.limit(n).coalesce(1).write.mode("overwrite").parquet(f"{tmp_dir}/journeys.parquet")
        profile = trip_analysis.hour_of_week_profile(spark, tmp_dir)
        totals.append([r.asDict() for r in profile.collect()])
    assert totals[0] != totals[1]


def test_communities_of_two_triangles(spark):
    pairs = [(1, 2), (2, 3), (3, 1), (4, 5), (5, 6), (6, 4)]
    edges = spark.createDataFrame([(a, b, 10.0) for a, b in pairs] + [(3, 4, 1.0)], "src long, dst long, w double")
    groups = {r.station_id: r.community for r in label_propagation(edges).collect()}
    assert len({groups[i] for i in (1, 2, 3)}) == len({groups[i] for i in (4, 5, 6)}) == 1
    assert groups[1] != groups[4]
    with pytest.raises(RuntimeError, match="settle"):
        pagerank(edges, max_iter=1)
