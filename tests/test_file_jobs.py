"""Jobs from files to files, and what the writers leave on disk."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from dockflow.operators import quality
from dockflow.operators.trips import prepare_trips
from dockflow.plans.weather_tables import site_lookup_job
from dockflow.sinks.writers import append_table, cluster_by_key
from dockflow.sources.readers import read_sites
from dockflow.sources.tables import Tables

NINE = "src_id src_name id_t id met_doma loc_ high_prcn_lat high_prcn_lon elevation".split()


def _file(folder: str, name: str, lines: list[str]) -> str:
    with open(f"{folder}/{name}", "w", encoding="utf-8") as file:
        file.write("\n".join(lines) + "\n")
    return f"{folder}/{name}"


@pytest.mark.parametrize("dated", [False, True])
def test_site_lists_with_and_without_dates(spark, tmp_dir, dated):
    names = NINE + ["src_opening_date", "src_closing_date"] * dated
    rows = [["708", "HEATHROW", "WMO", "03772", "SYNOP", "LONDON", "51.479", "-0.449", "25"],
            ["709", "KEW", "DCNN", "05106", "METAR", "SURREY", "51.5", "-0.3", ""]]
    rows = [r + ["1948-12-01", ""] * dated for r in rows]
    path = _file(tmp_dir, "sites.txt", ["\t".join(r) for r in [names, *rows]])
    got = read_sites(spark, path).collect()
    assert [tuple(r)[:9] for r in got] == [
        (708, "HEATHROW", "WMO", "03772", "SYNOP", "LONDON", 51.479, -0.449, 25),
        (709, "KEW", "DCNN", "05106", "METAR", "SURREY", 51.5, -0.3, None)]
    assert {tuple(r)[9:] for r in got} == {(dt.date(1948, 12, 1) if dated else None, None)}
    assert [r.src_id for r in site_lookup_job(spark, path).collect()] == [708]


def test_site_list_without_positions_fails(spark, tmp_dir):
    with pytest.raises(ValueError, match="high_prcn_lat"):
        read_sites(spark, _file(tmp_dir, "sites.txt", ["\t".join(NINE[:6]), "\t".join("1abcde")]))


def _line(fields: list[str], values: dict[str, str]) -> str:
    return ",".join((" " if i else "") + values.get(f, "") for i, f in enumerate(fields))


def test_appended_tables_keep_both_writes(spark, odd_root, tmp_dir):
    """Accepted and quarantined lines, appended twice, add up to twice the input."""
    raw = Tables(spark, odd_root).journeys
    annotated = quality.annotate_journeys(raw)
    parts = {"accepted": quality.valid_journeys(annotated), "quarantine": quality.quarantined_journeys(annotated)}
    for name, rows in parts.items():
        for _ in range(2):
            append_table(rows, f"{tmp_dir}/{name}")
        stored = spark.read.parquet(f"{tmp_dir}/{name}")
        assert stored.columns == rows.columns
        assert stored.exceptAll(rows.unionByName(rows)).isEmpty() and stored.count() == 2 * rows.count() > 0
    assert sum(spark.read.parquet(f"{tmp_dir}/{name}").count() for name in parts) == 2 * raw.count()


def test_equal_keys_share_a_partition(spark, odd_root):
    trips = prepare_trips(Tables(spark, odd_root).journeys)
    for keys in (["start_station_id"], ["bike_id", "end_station_id"]):
        laid_out = cluster_by_key(trips, keys, 7).withColumn("part", F.spark_partition_id())
        places = laid_out.groupBy(*keys).agg(F.count_distinct("part").alias("n"))
        assert places.where("n > 1").isEmpty()
        assert 1 < laid_out.select("part").distinct().count() <= 7
