"""Parquet writers for the output tables.

The default is to append, as every batch of the original jobs did. Writers never
funnel the data through a single task: compact layouts come from hashing rows to
tasks by their partition values, so each partition is written by one task while
partitions are written in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

DAILY = ("year", "month", "day")
MONTHLY = ("year", "month")


def append_table(df: DataFrame, path: str, partition_cols: tuple[str, ...] = (),
                 compression: str = "snappy") -> None:
    """Append ``df`` to the Parquet table at ``path``; a rerun appends the rows again."""
    writer = df.write.mode("append").option("compression", compression)
    if partition_cols:
        writer = writer.partitionBy(*partition_cols)
    writer.parquet(path)


def few_files(df: DataFrame, partition_cols: tuple[str, ...]) -> DataFrame:
    """Gather each output partition in one task, or in several where it is large."""
    return df.hint("rebalance", *partition_cols)


def write_daily(df: DataFrame, path: str, mode: str = "append") -> None:
    """Snappy Parquet partitioned by year, month and day.

    Rows with a null time land in the ``__HIVE_DEFAULT_PARTITION__`` folders and
    read back as null.
    """
    (few_files(df, DAILY).write.mode(mode).option("compression", "snappy")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(*DAILY).parquet(path))


def write_monthly(df: DataFrame, path: str, mode: str = "append") -> None:
    """Parquet partitioned by year and month; ``day`` stays a data column."""
    (few_files(df, MONTHLY).write.mode(mode).option("partitionOverwriteMode", "dynamic")
     .partitionBy(*MONTHLY).parquet(path))


def compact(df: DataFrame, partition_cols: tuple[str, ...]) -> DataFrame:
    """Put all rows of one output partition into one task (one file per partition)."""
    return df.repartition(*partition_cols)


def write_compact(df: DataFrame, path: str, partition_cols: tuple[str, ...] = DAILY,
                  mode: str = "append") -> None:
    """Write exactly one file per partition per write, partitions in parallel."""
    (compact(df, partition_cols).write.mode(mode).option("compression", "snappy")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_cols).parquet(path))


def overwrite_partitions(df: DataFrame, path: str, partition_cols: tuple[str, ...] = DAILY) -> None:
    """Replace exactly the partitions present in ``df``; leave all others untouched.

    Spark writes the new files to a staging folder and swaps each partition folder
    at commit by deleting the old one first. A run stopped between the two leaves
    that partition empty until the same rows are written again.
    """
    (few_files(df, partition_cols).write.mode("overwrite").option("compression", "snappy")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_cols).parquet(path))


def cluster_by_key(df: DataFrame, keys: list[str], n: int | None = None) -> DataFrame:
    """Hash-partition ``df`` so rows with equal ``keys`` share a partition.

    With ``n`` the result has exactly ``n`` partitions. A key holding a large
    share of the rows makes its partition as large; use it for keys without
    such skew, or before per-key work that needs all of a key's rows together.
    """
    return df.repartition(n, *keys) if n else df.repartition(*keys)
