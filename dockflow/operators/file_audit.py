"""What each export file of trip lines adds to the ones before it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockflow.operators.quality import RAW_JOURNEY_COLUMNS, annotate_journeys


def export_file_audit(raw: DataFrame, stations: DataFrame) -> DataFrame:
    """Lines, repeats, new rentals and unusable lines of every export file.

    A rental is new to the first file, by name, that holds it. ``bad_lines`` fail the checks
    of :func:`dockflow.operators.quality.annotate_journeys`; ``unplaced_lines`` touch no
    listed station at either end. Equal lines are counted before anything else, so each is
    parsed once, and every later step sees one row per file and rental. Most lines are
    distinct, so they are dealt out by their values first and each task holds a small part.
    """
    distinct = raw.repartition(*RAW_JOURNEY_COLUMNS).groupBy(*RAW_JOURNEY_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    parsed = annotate_journeys(distinct, keep=["copies"])
    for side in ("start", "end"):
        known = stations.select(F.col("id").alias(f"_{side}_id")).where(F.col(f"_{side}_id").isNotNull()).distinct()
        parsed = parsed.join(known, F.col(f"parsed.{side}_station_id") == F.col(f"_{side}_id"), "left")
    unplaced = F.col("_start_id").isNull() & F.col("_end_id").isNull()
    per_rental = parsed.groupBy("extract_file", "rental_id").agg(
        F.sum("copies").alias("lines"), F.sum(F.col("copies") - 1).alias("repeated_lines"),
        F.sum(F.when(F.col("reason").isNotNull(), F.col("copies")).otherwise(0)).alias("bad_lines"),
        F.sum(F.when(unplaced, F.col("copies")).otherwise(0)).alias("unplaced_lines"),
        F.min("parsed.end_ts").alias("first_end"), F.max("parsed.end_ts").alias("last_end"))
    first_file = F.min("extract_file").over(Window.partitionBy("rental_id"))
    seen = per_rental.withColumn("seen_before", F.col("extract_file") > first_file)
    # A null rental id is no rental.
    rental = F.col("rental_id").isNotNull()
    return seen.groupBy("extract_file").agg(
        F.sum("lines").alias("lines"), F.sum("repeated_lines").alias("repeated_lines"),
        F.count_if(rental).alias("rentals"), F.count_if(rental & F.col("seen_before")).alias("rentals_seen_before"),
        F.sum("bad_lines").alias("bad_lines"), F.sum("unplaced_lines").alias("unplaced_lines"),
        F.min("first_end").alias("first_end"), F.max("last_end").alias("last_end"))
