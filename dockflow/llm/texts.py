"""Distinct texts of a documents table, and helpers shared by the text operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.session import scratch_path


def text_key(column: str = "text"):
    """A 64-bit key of a text's content; null counts as empty."""
    return F.xxhash64(F.coalesce(F.col(column), F.lit("")))


def distinct_texts(docs: DataFrame) -> DataFrame:
    """One row ``(text_key, text, copies)`` per different text.

    Copies are counted before the shuffle, so a text that fills a third of the
    table reaches the next stage once per task.
    """
    return (docs.select(text_key().alias("text_key"), F.coalesce("text", F.lit("")).alias("text"))
            .groupBy("text_key").agg(F.first("text").alias("text"), F.count(F.lit(1)).alias("copies")))


def saved(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write a result below the shared checkpoint folder and read it back.

    This cuts the lineage, survives lost executors and gives the next step true sizes.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)
