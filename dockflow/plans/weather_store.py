"""Keeping the stored hourly weather table current as report files arrive."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.operators.weather import (
    HOURLY_COLUMNS,
    align_weather_rain,
    hourly_weather,
    rain_for_site,
    weather_for_site,
)
from dockflow.operators.weather_stats import best_reports, report_values, report_versions
from dockflow.sinks.tables import Ledger, in_partitions, merge_once, read_or_empty, touched
from dockflow.sinks.writers import MONTHLY, overwrite_partitions, write_monthly
from dockflow.sources.readers import read_rain, read_weather


def hourly_weather_job(spark: SparkSession, weather_glob: str, rain_glob: str, output: str,
                       site: str = "708", domain: str = "SREW", mode: str = "append") -> DataFrame:
    """The weather job from files to files: read headerless report files by field
    position, match one site's weather with its rain and write by year and month.

    ``mode='append'`` adds to the table, as every run of the original job did.
    """
    hourly = hourly_weather(read_weather(spark, weather_glob), read_rain(spark, rain_glob),
                            site, domain)
    write_monthly(hourly, output, mode)
    return hourly


def update_hourly_weather(spark: SparkSession, weather_batch: DataFrame, rain_batch: DataFrame,
                          batch_id: str, table_path: str, state_path: str, site: str = "708",
                          domain: str = "SREW") -> bool:
    """Fold one batch of new weather and rain lines into the stored hourly weather table.

    1. The batch's cleaned lines of the site are written to
       ``state_path/weather`` and ``state_path/rain`` by month and batch id
       (dynamic overwrite, so a repeat rewrites the same files).
    2. The months the batch touches are recomputed from the lines of every
       batch, so new weather meets rain of earlier batches and the reverse,
       and each month partition of ``table_path`` is replaced whole: no pair
       is written twice.
    3. The batch id is recorded in the ledger, last; a recorded batch is
       skipped. Returns whether the batch was processed.
    """
    w = weather_for_site(weather_batch, site)
    r = rain_for_site(rain_batch, site, domain)
    return fold_clean_reports(spark, w, r, batch_id, table_path, state_path)


def fold_clean_reports(spark: SparkSession, weather: DataFrame, rain: DataFrame, batch_id: str,
                       table_path: str, state_path: str) -> bool:
    """Steps 1-3 of :func:`update_hourly_weather` for already cleaned weather and rain
    lines (``weather_clean`` and ``rain_clean`` columns)."""
    ledger = Ledger(spark, f"{state_path}/ledger")
    if ledger.contains(batch_id):
        return False
    tag = {"year": F.year("ob_time"), "month": F.month("ob_time"), "batch": F.lit(batch_id)}
    w = weather.where(F.col("ob_time").isNotNull()).withColumns(tag)
    r = rain.where(F.col("ob_time").isNotNull()).withColumns(tag)
    overwrite_partitions(w, f"{state_path}/weather", MONTHLY + ("batch",))
    overwrite_partitions(r, f"{state_path}/rain", MONTHLY + ("batch",))
    stored_w = read_or_empty(spark, f"{state_path}/weather", w.schema)
    stored_r = read_or_empty(spark, f"{state_path}/rain", r.schema)
    months = touched(stored_w.where(F.col("batch") == batch_id), MONTHLY).unionByName(
        touched(stored_r.where(F.col("batch") == batch_id), MONTHLY)).distinct()
    pairs = align_weather_rain(in_partitions(stored_w, months, MONTHLY),
                               in_partitions(stored_r, months, MONTHLY))
    overwrite_partitions(pairs.select(*HOURLY_COLUMNS), table_path, MONTHLY)
    ledger.record([batch_id])
    return True


def merge_latest_reports(spark: SparkSession, weather_raw: DataFrame, table_path: str,
                         ledger_path: str) -> None:
    """Merge weather lines into a stored table of the best report per site and hour.

    A higher version replaces a lower one, whichever arrives first, and merging the same
    lines again changes nothing. Only the months of the given lines are read and
    rewritten. :func:`read_latest_reports` reads the table.
    """
    def merged() -> DataFrame:
        new = best_reports(report_versions(weather_raw)).withColumns(
            {"year": F.year("ob_time"), "month": F.month("ob_time")})
        stored = in_partitions(read_or_empty(spark, table_path, new.schema), new, MONTHLY)
        return best_reports(stored.unionByName(new)).withColumns(
            {"year": F.year("ob_time"), "month": F.month("ob_time")})

    merge_once(spark, uuid.uuid4().hex, merged, table_path, MONTHLY, ledger_path)


def read_latest_reports(spark: SparkSession, table_path: str) -> DataFrame:
    """The stored reports as flat columns."""
    return report_values(spark.read.parquet(table_path))
