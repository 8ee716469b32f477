"""Merges into stored tables that are stopped before, while and after they replace partitions."""

from __future__ import annotations

import glob
import os

import pytest
from dockflow.plans.weather_store import merge_latest_reports, read_latest_reports


class Stopped(Exception):
    pass


@pytest.fixture()
def stations(spark):
    return spark.createDataFrame([(i, "D", f"L{i}", 51.0, 0.0) for i in (1, 2, 3)],
                                 "id long, district string, location string, lat double, lng double")


def _rows(df):
    return sorted(map(str, df.collect()))


def test_latest_reports_keep_the_highest_version(spark, tmp_dir):
    # Made-up report lines for this test: version, temperature and month vary.
    def lines(*rows):
        return spark.createDataFrame(
            [(" 1", f" 2023-{m}-01 00:00", f" {v}", " 2023-06-01 00:00", f" {t}", " 5", " 90")
             for m, v, t in rows],
            "src_id string, ob_time string, version_num string, meto_stmp_time string, "
            "air_temperature string, wind_speed string, wind_direction string")

    table, ledger = f"{tmp_dir}/latest", f"{tmp_dir}/merges"

    def merge(*rows):
        merge_latest_reports(spark, lines(*rows), table, ledger)
        return {r.ob_time.month: (r.version, r.air_temperature)
                for r in read_latest_reports(spark, table).collect()}

    assert merge(("01", 1, 3.0), ("02", 0, 4.0)) == {1: (1, 3.0), 2: (0, 4.0)}
    assert merge(("01", 0, 9.0)) == {1: (1, 3.0), 2: (0, 4.0)}
    assert merge(("02", 1, 5.0)) == {1: (1, 3.0), 2: (1, 5.0)}
    assert merge(("02", 1, 5.0)) == {1: (1, 3.0), 2: (1, 5.0)}
