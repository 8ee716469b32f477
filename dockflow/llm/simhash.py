"""Near-duplicate documents by SimHash fingerprints, found with vantage points.

Two 64-bit fingerprints that differ in at most ``distance`` bits differ in at most
``distance // 2`` bits of their lower or of their upper half. Each half is searched
with a vantage-point tree: a level compares the Hamming distance to one vantage point
with a radius and sends the fingerprint inside or outside. By the triangle bound a
partner can lie across that radius only if the fingerprint is within the tolerance of
it, so only then does it visit both sides. A leaf is one shard of the search.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from math import ceil, log2

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.llm import textarrays as ta
from dockflow.llm.components import connected_components, merge
from dockflow.llm.texts import saved, text_key

LEAF = 1024
#: Fingerprints from which the vantage points and their radii are chosen.
SAMPLE = 4096


def _fingerprints(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    digest = xxhash.xxh64_intdigest
    for batch in batches:
        for first, end, data, offsets in ta.text_blocks(batch.column("text")):
            data = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
            starts, ends, firsts = ta.word_bounds(data, offsets)
            text, starts, ends = ta.joined(data, starts, ends, firsts)
            counts = np.diff(firsts)
            shingles = np.where(counts == 0, 0, np.maximum(counts - words + 1, 1))
            cuts = np.concatenate([[0], np.cumsum(shingles)])
            rows = np.repeat(np.arange(len(counts)), shingles)
            at = firsts[rows] + np.arange(cuts[-1]) - cuts[rows]
            last = np.minimum(at + words, firsts[rows + 1]) - 1
            text = text.tobytes()
            hashes = np.array([digest(text[a:b], 42) for a, b in zip(starts[at].tolist(), ends[last].tolist())],
                              "<u8")
            prints = np.zeros(len(counts), np.uint64)
            some = np.flatnonzero(shingles)
            if len(some):
                bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
                sums = np.add.reduceat(bits, cuts[some], axis=0, dtype=np.int32)
                prints[some] = np.packbits(sums * 2 > shingles[some, None], axis=1, bitorder="little").view("<u8")[:, 0]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(first, end - first), batch.column("text_key").slice(first, end - first),
                 pa.array(prints.view(np.int64))], ["doc_id", "text_key", "fingerprint"])


def fingerprints(docs: DataFrame, words: int = 3) -> DataFrame:
    """``(doc_id, text_key, fingerprint)`` for every row of ``docs``.

    A bit is set if more than half of the XXH64 values (seed 42) of the text's shingles
    of ``words`` words have it. A-Z count as a-z, words are separated by ASCII white
    space, repeated shingles count each time. A shorter text is one shingle; a text
    without words, or a null one, has fingerprint 0.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text", text_key().alias("text_key")).mapInArrow(
        partial(_fingerprints, words=words), f"doc_id {kind}, text_key long, fingerprint long")


def _vantage_points(sample: np.ndarray, levels: int) -> list[list[tuple[int, int]]]:
    """For each half, a vantage point and the radius that halves the sample, by level."""
    picks = np.random.default_rng(11)
    halves = []
    for shift in (0, 32):
        half = (sample >> np.uint64(shift)) & np.uint64(0xFFFFFFFF)
        points = picks.integers(0, 1 << 32, levels, dtype=np.uint64)
        halves.append([(int(p), int(np.median(np.bitwise_count(half ^ p)))) for p in points])
    return halves


def _shards(batches: Iterator[pa.RecordBatch], halves: list, tolerance: int) -> Iterator[pa.RecordBatch]:
    """Each fingerprint once per leaf that can hold a partner; ``own`` marks where it lives."""
    for batch in batches:
        prints = batch.column("fingerprint").to_numpy().view(np.uint64)
        for side, levels in enumerate(halves):
            half = (prints >> np.uint64(32 * side)) & np.uint64(0xFFFFFFFF)
            at, leaf, own = np.arange(len(prints)), np.full(len(prints), side, np.int64), np.ones(len(prints), bool)
            for point, radius in levels:
                away = np.bitwise_count(half[at] ^ np.uint64(point)).astype(np.int64)
                outside = away > radius
                both = np.where(outside, away - tolerance <= radius, away + tolerance > radius)
                leaf = np.append(2 * leaf + outside, 2 * leaf[both] + ~outside[both])
                at, own = np.append(at, at[both]), np.append(own, np.zeros(int(both.sum()), bool))
            yield pa.RecordBatch.from_arrays(
                [pa.array(leaf), pa.array(np.full(len(at), side, np.int32)), pa.array(prints[at].view(np.int64)), pa.array(own)],
                ["leaf", "side", "fingerprint", "own"])


def _links(table: pa.Table, distance: int) -> pa.Table:
    """Links that join what a leaf shows to be connected: at most one per fingerprint."""
    prints = table.column("fingerprint").to_numpy().view(np.uint64)
    own = np.flatnonzero(table.column("own").to_numpy())
    parents = np.arange(len(prints))
    step = max(1, (1 << 20) // max(1, len(own)))
    for first in range(0, len(prints), step):
        near = np.bitwise_count(prints[first : first + step, None] ^ prints[own][None, :]) <= distance
        left, right = np.nonzero(near)
        parents = merge(parents, left + first, own[right])
    moved = np.flatnonzero(parents != np.arange(len(prints)))
    signed = prints.view(np.int64)
    return pa.table({"a": signed[moved], "b": signed[parents[moved]]})


def near_fingerprints(prints: DataFrame, distance: int = 3) -> DataFrame:
    """``(fingerprint, component)`` for fingerprints linked to a different one.

    Links join fingerprints that differ in at most ``distance`` bits. Equal fingerprints
    are searched once, whatever their number.
    """
    different = saved(prints.select("fingerprint").distinct(), "fingerprints")
    levels = max(0, ceil(log2(max(1, different.count()) / LEAF)))
    sample = np.array([r[0] for r in different.orderBy(F.xxhash64("fingerprint")).limit(SAMPLE).collect()] or [0],
                      np.int64).view(np.uint64)
    halves = _vantage_points(sample, levels)
    shards = different.mapInArrow(partial(_shards, halves=halves, tolerance=distance // 2),
                                  "leaf long, side int, fingerprint long, own boolean")
    links = shards.groupBy("side", "leaf").applyInArrow(lambda leaf: _links(leaf, distance), "a long, b long")
    return connected_components(links).withColumnRenamed("id", "fingerprint")


def _groups(prints: DataFrame, distance: int) -> DataFrame:
    """``prints`` with the component of each fingerprint."""
    classes = near_fingerprints(prints, distance)
    return prints.join(classes, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))


def near_duplicates(docs: DataFrame, words: int = 3, distance: int = 3) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs``.

    ``component_id`` is the least ``doc_id`` reachable over links of at most
    ``distance`` differing bits, the row itself included; null if all of those are null.
    """
    groups = _groups(saved(fingerprints(docs, words), "prints"), distance)
    least = groups.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return groups.join(least, "component").select("doc_id", "fingerprint", "component_id")


def one_per_group(docs: DataFrame, words: int = 3, distance: int = 3) -> DataFrame:
    """``docs`` with one row of each group of near duplicates, that of the least ``doc_id``.

    Rows without a ``doc_id`` come last. Of rows with the same id and text one stays.
    """
    groups = _groups(saved(fingerprints(docs, words), "prints"), distance)
    first = groups.groupBy("component").agg(
        F.min(F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "text_key")).alias("first"))
    first = first.select(F.col("first.doc_id").alias("_id"), F.col("first.text_key").alias("_key"))
    kept = docs.withColumn("_text_key", text_key()).join(
        first, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_text_key") == F.col("_key")), "left_semi")
    return kept.dropDuplicates(["doc_id", "_text_key"]).select(docs.columns)


def simhash_groups(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint, in hexadecimal, and near-duplicate group of every document."""
    groups = near_duplicates(spark.read.parquet(f"{root}/documents.parquet"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
