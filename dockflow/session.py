"""Session set-up and shared storage locations."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

#: Settings every dockflow job expects. Adaptive execution re-plans joins and
#: shuffle sizes at run time and splits skewed partitions; the session zone is
#: pinned so that any zoned helper Spark applies behaves the same everywhere
#: (all dockflow times are zone-less ``timestamp_ntz`` values).
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def shuffle_partitions_for(shuffle_bytes: int, target_bytes: int = 256 * 1024 ** 2) -> int:
    """A ``spark.sql.shuffle.partitions`` value for a shuffle of ``shuffle_bytes``.

    Adaptive execution merges small shuffle partitions but never splits large
    ones (outside skewed joins), so the setting must be sized for the largest
    shuffle of a job: about 256 MiB per partition. Aggregating queries shuffle
    far less than they read (map-side partial aggregation); de-duplication and
    validation shuffle every raw line.
    """
    return max(1, -(-shuffle_bytes // target_bytes))


def get_session(app_name: str = "dockflow", conf: dict | None = None) -> SparkSession:
    """Return the active session, or build one with :data:`DEFAULT_CONF`."""
    builder = SparkSession.builder.appName(app_name)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that cut lineage or keep state put their files below this folder, which
    on a cluster must be storage every executor can reach. Where the setting is
    missing, a folder below the session's warehouse takes its place, since every
    executor reaches that too.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_scratch"
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder name below the checkpoint root for one run of ``name``."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


class RoundStore:
    """Written tables for the rounds of an iterative job, below the checkpoint root.

    Each round's result is written as Parquet and read back, which cuts the
    lineage and gives the next round fresh size statistics (a checkpointed
    plan would carry its parents' size estimates, which multiply round after
    round). Only this run's own folder is used; rounds older than the previous
    one are deleted as the job goes on, and the last two stay for the caller.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.base = scratch_path(spark, name)
        self.count = 0

    def save(self, df: DataFrame) -> DataFrame:
        path = f"{self.base}/round-{self.count:05d}"
        df.write.mode("overwrite").parquet(path)
        if self.count >= 2:
            self._delete(f"{self.base}/round-{self.count - 2:05d}")
        self.count += 1
        return self.spark.read.parquet(path)

    def _delete(self, path: str) -> None:
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        fs.delete(hpath, True)


def keep_small(df: DataFrame) -> DataFrame:
    """Write an aggregated intermediate that several branches of one query read.

    Used only for tables reduced to one row per station and day, per bucket or
    per weekday and hour, whose size is bounded by the station count and the
    time span rather than by the trips. Without it, each branch (for example a
    scalar subquery for a span) would scan and aggregate the trips again,
    because column pruning makes the branches differ. Each call writes its own
    folder, so a query always sees its input as it is now.
    """
    return RoundStore(df.sparkSession, "small").save(df)
