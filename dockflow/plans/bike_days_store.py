"""A stored table that tells exactly how many bikes were used in any period of days.

For each day it counts the bikes used then by the day of their use before. A bike used in a
period is counted at its first use there, whose previous use lies before the period; so the
answer is one sum over a table whose size follows the calendar, not the trips. Every batch
of trips adds rows with what it changes in these counts, which may be negative where a late
trip falls between two known days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockflow.session import keep_small
from dockflow.sinks.tables import Ledger, read_or_empty
from dockflow.sinks.writers import overwrite_partitions

#: Stands for "never before".
_NEVER = -(2 ** 31)


def _steps(days: DataFrame, weight: int) -> DataFrame:
    """Each use of a bike with the day of its use before, counted ``weight`` times."""
    before = F.lag("day", 1, _NEVER).over(Window.partitionBy("bike_id").orderBy("day"))
    return days.select("day", before.alias("previous_day"), F.lit(weight).alias("weight"))


def merge_bike_days(spark: SparkSession, trips: DataFrame, batch_id: str, path: str) -> bool:
    """Add the trips of a new export file (or of several) to the store at ``path``.

    Earlier trips aren't read again: the store keeps the days of each bike, and only those
    of bikes with a new day are compared. Parts of a batch that was stopped don't count and
    are replaced when it runs again; a batch that is recorded is skipped.
    """
    ledger = Ledger(spark, f"{path}/ledger")
    if ledger.contains(batch_id):
        return False
    pairs = (trips.where(F.col("start_ts").isNotNull() & F.col("bike_id").isNotNull())
             .select("bike_id", F.unix_date(F.to_date("start_ts")).alias("day")).distinct())
    stored = recorded(spark, path, "days", pairs).select("bike_id", "day")
    new = keep_small(pairs.join(stored, ["bike_id", "day"], "left_anti"))
    known = stored.join(new.select("bike_id").distinct(), "bike_id", "left_semi")
    changes = (_steps(known.unionByName(new), 1).unionByName(_steps(known, -1)).groupBy("previous_day", "day")
               .agg(F.sum("weight").alias("bikes")).where("bikes != 0"))
    overwrite_partitions(new.withColumn("batch", F.lit(batch_id)), f"{path}/days", ("batch",))
    overwrite_partitions(changes.withColumn("batch", F.lit(batch_id)), f"{path}/steps", ("batch",))
    ledger.record([batch_id])
    return True


def recorded(spark: SparkSession, path: str, part: str, like: DataFrame) -> DataFrame:
    """Rows of finished batches in one part of the store."""
    schema = like.limit(0).withColumn("batch", F.lit("")).schema
    done = Ledger(spark, f"{path}/ledger").done().select(F.col("batch_id").alias("batch"))
    return read_or_empty(spark, f"{path}/{part}", schema).join(done, "batch", "left_semi")


def _all_steps(spark: SparkSession, path: str) -> DataFrame:
    like = spark.createDataFrame([], "previous_day int, day int, bikes long")
    return (recorded(spark, path, "steps", like).groupBy("previous_day", "day").agg(F.sum("bikes").alias("bikes"))
            .where("bikes != 0"))


def bikes_in_period(spark: SparkSession, path: str, first: dt.date, last: dt.date) -> int:
    """The exact number of different bikes used from ``first`` to ``last``, both included."""
    start, end = (F.unix_date(F.lit(d)) for d in (first, last))
    steps = _all_steps(spark, path).where((F.col("previous_day") < start) & F.col("day").between(start, end))
    return steps.agg(F.coalesce(F.sum("bikes"), F.lit(0))).first()[0]


def bikes_in_all_periods(spark: SparkSession, path: str) -> DataFrame:
    """That number for every period whose first and last day were days of use.

    Two running sums: over previous days, for the bikes of a day that are new in a period
    starting on each earlier day, and over days, for those of the whole period.
    """
    steps = keep_small(_all_steps(spark, path))
    days = steps.agg(F.collect_set("day")).scalar()
    periods = steps.select("day").distinct().select("day", F.explode(days).alias("first_day")).where("first_day <= day").select(
        "*", F.lit(0).alias("bikes"), F.lit(True).alias("asks"))
    # A previous day counts for periods that start later, so questions come first.
    known = steps.select("day", F.col("previous_day").alias("first_day"), "bikes", F.lit(False).alias("asks"))
    up_to = Window.partitionBy("day").orderBy("first_day", F.desc("asks")).rowsBetween(Window.unboundedPreceding, 0)
    new = periods.unionByName(known).withColumn("new", F.sum("bikes").over(up_to)).where("asks")
    through = Window.partitionBy("first_day").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return new.select(F.date_from_unix_date("first_day").alias("first_date"), F.date_from_unix_date("day").alias("last_date"),
                      F.sum("new").over(through).alias("bikes"))
