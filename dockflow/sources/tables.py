"""Access to a folder of stored Parquet tables, one file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet``; columns are pruned and filters pushed at the scan."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


class Tables:
    """The six input tables of the project, read lazily from one folder.

    ``journeys``        raw trip export lines (text times and station ids)
    ``ebike_journeys``  raw e-bike trip export lines, in the same layout
    ``docks``           docking stations with district, location and position
    ``weather_sites``   weather-site identifiers and positions
    ``weather_reports`` raw hourly weather report lines (padded text)
    ``rain_reports``    raw hourly rain report lines (padded text)
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in ("journeys", "ebike_journeys", "docks", "weather_sites", "weather_reports", "rain_reports"):
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)
