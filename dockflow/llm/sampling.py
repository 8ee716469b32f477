"""Bounded samples of documents for fitting models, and held-out parts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def remainder(column: str, parts: int) -> Column:
    """The part, 0 to ``parts`` - 1, of an id: CRC-32 of its decimal text; null goes to part 0."""
    return F.coalesce(F.crc32(F.col(column).cast("string")) % parts, F.lit(0))


def sampled_ids(table: DataFrame, size: int) -> DataFrame:
    """At most ``size`` rows of ``table``, chosen by a hash of their ``doc_id``."""
    return table.where("doc_id IS NOT NULL").orderBy(F.xxhash64("doc_id", F.lit("sample")), "doc_id").limit(size)


def with_texts(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The sampled rows ``ids``, whose number is bounded, with their texts."""
    return docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id")
