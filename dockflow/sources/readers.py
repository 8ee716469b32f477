"""Readers for the raw export files.

Each reader takes any Hadoop-compatible path or glob and an explicit schema, so no
job pays for a schema-inference pass over the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.sources.schemas import (
    RAIN_SCHEMA,
    SITE_DATES,
    SITE_SCHEMA,
    STATION_SCHEMA,
    TRIP_CSV_SCHEMA,
    TRIP_HEADER,
    WEATHER_SCHEMA,
)


def read_trips(spark: SparkSession, paths: str | list[str], base: str | None = None) -> DataFrame:
    """Read trip export CSV files into the raw journeys layout.

    Every file's header is checked against the expected names and order
    (``enforceSchema=False``): a file whose columns come in another order fails
    the read instead of being silently misread. ``extract_file`` is the path of
    the file each line came from, relative to ``base`` when it is given.
    """
    raw = (spark.read
           .option("header", True)
           .option("enforceSchema", False)
           # Otherwise Spark checks only the names of the columns that a query reads.
           .option("columnPruning", False)
           .option("multiLine", False)
           .option("mode", "PERMISSIVE")
           .schema(TRIP_CSV_SCHEMA)
           .csv(paths))
    file_path = F.col("_metadata.file_path")
    if base:
        prefix = base.rstrip("/") + "/"
        file_path = F.when(file_path.startswith(prefix),
                           F.expr(f"substring(_metadata.file_path, {len(prefix) + 1})")
                           ).otherwise(file_path)
        # A local base may be written without the file: scheme Spark reports.
        if not base.startswith(("file:", "hdfs:", "s3", "gs:", "abfs")):
            local = "file:" + prefix
            file_path = F.when(F.col("_metadata.file_path").startswith(local),
                               F.expr(f"substring(_metadata.file_path, {len(local) + 1})")
                               ).otherwise(file_path)
    cols = [F.col(f"`{h}`").alias(n) for h, n in TRIP_HEADER]
    cols[0] = F.col("`Rental Id`").try_cast("bigint").alias("rental_id")
    cols[1] = F.col("Duration").try_cast("bigint").alias("duration")
    cols[2] = F.col("`Bike Id`").try_cast("bigint").alias("bike_id")
    return raw.select(*cols, file_path.alias("extract_file"))


def read_stations(spark: SparkSession, path: str) -> DataFrame:
    """Read the docking-station list from JSON Lines or from one JSON array."""
    return spark.read.schema(STATION_SCHEMA).json(path).select(
        "id", "district", "location", "lat", "lng")


def read_sites(spark: SparkSession, path: str) -> DataFrame:
    """Read the tab-separated weather-site list, whose columns its header names.

    Columns may come in any order and further ones are ignored. Lists without opening and
    closing dates have nulls there; a list that lacks another column fails.
    """
    raw = spark.read.option("header", True).option("sep", "\t").csv(path)
    found = {name.strip().lower(): name for name in raw.columns}
    missing = [f.name for f in SITE_SCHEMA if f.name not in found and f.name not in SITE_DATES]
    if missing:
        raise ValueError(f"the site list lacks {', '.join(missing)}")
    return raw.select(*[
        (F.col(f"`{found[f.name]}`") if f.name in found else F.lit(None)).try_cast(f.dataType).alias(f.name)
        for f in SITE_SCHEMA])


def _read_positional(spark: SparkSession, paths, schema) -> DataFrame:
    # Fields are padded with one leading blank; the report readers keep the text
    # exactly as cut, and the cleaning step trims it.
    return (spark.read
            .option("header", False)
            .option("sep", ",")
            .option("mode", "PERMISSIVE")
            .schema(schema)
            .csv(paths))


def read_weather(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read headerless hourly weather report lines into 104 text fields by position.

    Short lines are padded with nulls and extra fields are cut off.
    """
    return _read_positional(spark, paths, WEATHER_SCHEMA)


def read_rain(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read headerless hourly rain report lines into 15 text fields by position."""
    return _read_positional(spark, paths, RAIN_SCHEMA)
