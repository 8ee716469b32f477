"""Physical plans and stored layouts: one scan, pruned columns, pushed filters,
no Python in the core queries, one file per written partition."""

from __future__ import annotations

import contextlib
import io
import os

from dockflow.plans import activity_store, trip_tables, weather_tables


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_station_activity_scans_trips_once_with_pruned_columns(spark, small_root):
    plan = _plan(trip_tables.station_activity(spark, small_root))
    assert plan.count("journeys.parquet") == 1
    assert "ReadSchema: struct<end_date:string,end_station_id:string,start_date:string," \
           "start_station_id:string>" in plan
    assert "BroadcastHashJoin" in plan or "SortMergeJoin" in plan
    assert "PythonUDF" not in plan and "EvalPython" not in plan
    # One shuffle for the counts; the station list joins without another one.
    assert plan.count("Exchange hashpartitioning") + plan.count("hashpartitioning(") >= 1
    assert "SortMergeJoin" not in plan


def test_site_filter_reaches_the_scan(spark, small_root):
    plan = _plan(weather_tables.weather_clean(spark, small_root))
    assert "StringContains(src_id,708)" in plan


def test_core_queries_stay_in_the_jvm(spark, small_root):
    for fn in (trip_tables.parsed_journeys, trip_tables.directional_flows,
               weather_tables.hourly_weather, trip_tables.merged_station_counts):
        plan = _plan(fn(spark, small_root))
        assert "EvalPython" not in plan and "PythonUDF" not in plan, fn.__name__


def test_compact_files_one_per_day(spark, small_root, tmp_dir):
    out = f"{tmp_dir}/compact"
    rows = activity_store.compact_activity_files(spark, small_root, out).count()
    assert rows == trip_tables.station_activity(spark, small_root).count()
    for dirpath, _, files in os.walk(out):
        data = [f for f in files if f.endswith(".parquet")]
        if "day=" in os.path.basename(dirpath):
            assert len(data) == 1, dirpath


def test_overwrite_days_is_repeatable_and_leaves_other_days(spark, small_root, tmp_dir):
    out = f"{tmp_dir}/days"
    other = f"{out}/year=2001/month=1/day=1"
    spark.createDataFrame([(1, "x")], "id long, location string").write.parquet(other)
    before = sorted(os.listdir(other))
    first = activity_store.station_activity_overwrite_days(spark, small_root, out).count()
    second = activity_store.station_activity_overwrite_days(spark, small_root, out).count()
    assert first == second == trip_tables.station_activity(spark, small_root).count()
    assert sorted(os.listdir(other)) == before
