"""Edge cases of parsing, counting and matching, through the real file readers."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from dockflow.operators import trips as tr
from dockflow.sources.readers import read_rain, read_stations

T = dt.datetime


def _write(path: str, text: str) -> str:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


EDGE_TRIPS = [
    # Trip 1 crosses a year boundary.
    {"rental_id": "1", "start_station_id": "1", "start_date": "31/12/2023 23:50",
     "end_station_id": "2", "end_date": "01/01/2024 00:04"},
    # Trip 2 has a zero-padded id and returns within its bucket.
    {"rental_id": "2", "start_station_id": "01", "start_date": "31/12/2023 23:59",
     "end_station_id": "1", "end_date": "31/12/2023 23:59"},
    # Trip 3 has seconds and an unknown end station.
    {"rental_id": "3", "start_station_id": "2", "start_date": "1/1/2024 0:09:59",
     "end_station_id": "99", "end_date": "01/01/2024 00:30"},
    # Trip 4 starts on a bucket boundary and has a junk end id.
    {"rental_id": "4", "start_station_id": "2", "start_date": "01/01/2024 00:10",
     "end_station_id": "n/a", "end_date": "01/01/2024 00:20"},
    # Trip 5 has an impossible start date and no end.
    {"rental_id": "5", "start_station_id": "1", "start_date": "31/02/2024 10:00",
     "end_station_id": "1", "end_date": ""},
]


def test_one_pass_counts_equal_outer_join(spark, odd_root):
    trips = tr.prepare_trips(spark.read.parquet(f"{odd_root}/journeys.parquet"))
    one = tr.station_counts(trips).collect()
    two = tr.merge_counts(tr.departure_counts(trips), tr.arrival_counts(trips)).collect()
    assert sorted(map(tuple, one), key=repr) == sorted(map(tuple, two), key=repr)
    n = trips.count()
    assert sum(r.start_count for r in one) == n
    assert sum(r.end_count for r in one) == n


def test_buckets_bound_their_times(spark, odd_root):
    trips = tr.prepare_trips(spark.read.parquet(f"{odd_root}/journeys.parquet"))
    ten = dt.timedelta(minutes=10)
    for r in trips.select("start_ts", "start_bucket", "end_ts", "end_bucket").collect():
        for ts, b in ((r.start_ts, r.start_bucket), (r.end_ts, r.end_bucket)):
            assert (ts is None) == (b is None)
            if ts is not None:
                assert b <= ts < b + ten and b.minute % 10 == 0 and b.second == 0


@pytest.mark.parametrize("text,expected", [
    ("23:46", T(2023, 8, 3, 23, 40)), ("16:15", T(2023, 8, 3, 16, 10)),
    ("16:55", T(2023, 8, 3, 16, 50)), ("21:19", T(2023, 8, 3, 21, 10)),
    ("18:10", T(2023, 8, 3, 18, 10)),
])
def test_ten_minute_buckets(spark, text, expected):
    raw = spark.createDataFrame([(1, f"03/08/2023 {text}")], "rental_id long, start_date string")
    row = raw.select(tr.micros_to_time(tr.time_micros("start_date", tr.TRIP_TIME_FORMAT), 10)
                     .alias("b")).first()
    assert row.b == expected


def test_stations_json_lines_or_array(spark, tmp_dir):
    lines = _write(f"{tmp_dir}/a.json", '{"id": 115, "district": "Aldgate"}\n'
                                          '{"id": 697, "district": "Angel"}\n')
    array = _write(f"{tmp_dir}/b.json", '[{"id": 115, "district": "Aldgate"},'
                                          '{"id": 697, "district": "Angel"}]')
    a = sorted(map(tuple, read_stations(spark, lines).collect()))
    b = sorted(map(tuple, read_stations(spark, array).collect()))
    assert a == b and len(a) == 2


def _report_line(fields: list[str], values: dict[str, str]) -> str:
    return ",".join(values.get(f, " ") for f in fields)


def test_ragged_report_lines(spark, tmp_dir):
    path = _write(f"{tmp_dir}/rain/r.txt", "2021-01-01 00:00, 1\n"
                  + ",".join([" x"] * 20) + "\n")
    rows = read_rain(spark, path).collect()
    assert len(rows) == 2
    assert rows[0].id == " 1" and rows[0].prcp_amt is None
    assert rows[1].prcp_amt_j == " x"


def test_leading_zeros(spark):
    df = spark.createDataFrame([(" 03772",), (" 100",), (" 000",)], "id string")
    from dockflow.functions.columns import strip_leading_zeros
    assert [r.x for r in df.select(strip_leading_zeros("id").alias("x")).collect()] == \
        ["3772", "100", ""]


def test_duration_outliers_of_a_station_pair(spark):
    # Made-up trips for this test: twenty alike and one far longer; the way back is a pair of its own.
    from dockflow.operators.routes import duration_outliers
    rows = [(i, "f", 1, 2, 600) for i in range(20)] + [
        (20, "f", 1, 2, 6600), (21, "f", 2, 1, 6600), (22, "f", 1, 2, None),
        (23, "f", 1, 2, -5), (24, "f", None, 2, 99999)]
    trips = spark.createDataFrame(rows, "rental_id long, extract_file string, "
                                        "start_station_id long, end_station_id long, duration_s long")
    found = duration_outliers(trips).collect()
    assert [r.rental_id for r in found] == [20]
    assert found[0].z == pytest.approx(20 ** 0.5)
