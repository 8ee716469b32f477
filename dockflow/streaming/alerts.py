"""Alerts for bikes that aren't back in time, from a live stream of starts and returns."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from dockflow.sinks.tables import delete_path, read_or_empty
from dockflow.sinks.writers import overwrite_partitions
from dockflow.streaming.jobs import _start

RENTAL_EVENTS_SCHEMA = StructType([
    StructField("rental_id", LongType()), StructField("kind", StringType()), StructField("at", TimestampNTZType()),
    StructField("bike_id", LongType()), StructField("station_id", LongType())])

_ALERTS = StructType([
    StructField("rental_id", LongType()), StructField("bike_id", LongType()), StructField("station_id", LongType()),
    StructField("started_at", TimestampNTZType()), StructField("due_at", TimestampNTZType())])
#: What is known of a rental after a batch. ``status`` is 'open', 'back' or 'overdue'.
_RENTALS = StructType([*_ALERTS, StructField("returned_at", TimestampNTZType()), StructField("batch", LongType()),
                       StructField("status", StringType())])


def follow_rentals(events: DataFrame, limit: dt.timedelta = dt.timedelta(hours=24)) -> DataFrame:
    """One row per rental with its first start, its due time and its status.

    A rental is 'back' if a return lies within ``limit`` of its first start, 'overdue' if
    none does and ``events`` hold one later than the due time, and 'open' otherwise. A
    return without a start is open while its start may still come within the same minute.
    """
    start, back = F.col("kind") == "start", F.col("kind") == "return"
    first = F.min(F.when(start, F.col("at"))).over(Window.partitionBy("rental_id"))
    now = events.agg(F.max("at")).scalar()
    at_first = start & (F.col("at") == F.col("started_at"))
    due = F.col("started_at") + F.lit(limit)
    rentals = (events.where(F.col("rental_id").isNotNull() & F.col("at").isNotNull())
               .withColumn("started_at", first).withColumn("due_at", due)
               .groupBy("rental_id").agg(
                   F.min(F.when(at_first, F.col("bike_id"))).alias("bike_id"),
                   F.min(F.when(at_first, F.col("station_id"))).alias("station_id"),
                   F.min("started_at").alias("started_at"), F.min("due_at").alias("due_at"),
                   F.max(F.when(back, F.col("at"))).alias("returned_at"),
                   F.max(back & F.col("at").between(F.col("started_at"), F.col("due_at"))).alias("in_time")))
    status = F.when(F.col("in_time"), "back").when(F.col("due_at") < now, "overdue").otherwise("open")
    return (rentals.withColumn("status", status).drop("in_time")
            .where(F.col("started_at").isNotNull() | (F.col("returned_at") >= now)))


def start_overdue_alerts(spark: SparkSession, source: str, table_path: str, checkpoint: str,
                         limit: dt.timedelta = dt.timedelta(hours=24), files_per_batch: int = 1,
                         trigger: dict | None = None) -> StreamingQuery:
    """Append an alert to a Parquet table for each rental that no return ends within ``limit``.

    Files in ``source`` hold starts and returns in order of their time ``at``, to the minute.
    The alert is raised when the stream's time passes the due time, whether or not the rental
    is heard of again; a bike that comes back later changes nothing, and neither do repeated
    events. Rentals without a start give none.

    What each batch finds out is stored below ``checkpoint`` under its number: open rentals,
    which the next batch takes up, and the ids of settled ones, so that a start sent again
    later is not taken for a new one. A batch repeated after a stop finds the same rentals
    and appends only alerts that the table lacks, so none is lost or repeated.
    """
    state = f"{checkpoint}/_rentals"
    events = (spark.readStream.schema(RENTAL_EVENTS_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
              .option("latestFirst", False).parquet(source))
    written: set[int] = set()

    def run(arrived: DataFrame, batch_id: int) -> None:
        session = arrived.sparkSession
        known = read_or_empty(session, state, _RENTALS)
        before = known.where((F.col("batch") == batch_id - 1) & (F.col("status") == "open"))
        settled = known.where((F.col("batch") < batch_id) & (F.col("status") != "open")).select("rental_id")
        waiting = before.select(F.inline(F.array(
            F.struct("rental_id", F.lit("start").alias("kind"), F.col("started_at").alias("at"), "bike_id", "station_id"),
            F.struct("rental_id", F.lit("return").alias("kind"), F.col("returned_at").alias("at"), "bike_id", "station_id"))))
        followed = follow_rentals(arrived.unionByName(waiting), limit).join(settled, "rental_id", "left_anti")
        overwrite_partitions(followed.withColumn("batch", F.lit(batch_id).cast("long")).select(*_RENTALS.names),
                             state, ("batch", "status"))
        written.add(batch_id)
        overdue = (session.read.schema(_RENTALS).parquet(state)
                   .where((F.col("batch") == batch_id) & (F.col("status") == "overdue")).select(*_ALERTS.names))
        raised = read_or_empty(session, table_path, _ALERTS).select("rental_id")
        overdue.join(raised, "rental_id", "left_anti").write.mode("append").parquet(table_path)
        if batch_id - 2 in written:
            # Later batches need only the settled rentals of that one.
            delete_path(session, f"{state}/batch={batch_id - 2}/status=open")

    return _start(events.writeStream.foreachBatch(run), checkpoint, trigger)
