"""Near-duplicate vectors by an epsilon grid order join.

Unit vectors with a cosine of at least c lie within sqrt(2 - 2c) of each other, also in
any projection. Vectors are sorted by their grid cells of that width on the leading
principal dimensions and cut into blocks. Only blocks whose bounds are that close are
joined, and the join halves both sequences again as long as parts can be skipped.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from math import sqrt

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.llm.components import connected_components, merge
from dockflow.llm.texts import saved

#: Vectors from which the principal dimensions are taken.
SAMPLE = 4096
DIMENSIONS = 4
BLOCK = 512
#: Sequences up to this length are compared without further halving.
LEAF = 128


def _matrix(column: pa.Array) -> np.ndarray:
    """Unit vectors, in double precision, of a column of equally long lists."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    rows = flat.reshape(len(column), -1)
    return rows / np.linalg.norm(rows / np.abs(rows).max(axis=1, keepdims=True), axis=1, keepdims=True) / np.abs(
        rows).max(axis=1, keepdims=True)


def _cells(batches: Iterator[pa.RecordBatch], axes: dict, width: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = batch.column("size").to_numpy()
        for size in np.unique(sizes):
            part = batch.filter(pa.array(sizes == size))
            places = _matrix(part.column("embedding")) @ axes.get(int(size), np.zeros((size, DIMENSIONS)))
            yield pa.RecordBatch.from_arrays(
                [*part.columns, *(pa.array(np.floor(p / width).astype(np.int64)) for p in places.T)],
                [*part.schema.names, *(f"c{i}" for i in range(DIMENSIONS))])


def _blocks(batches: Iterator[pa.RecordBatch], axes: dict) -> Iterator[pa.RecordBatch]:
    """Runs of up to ``BLOCK`` sorted vectors of one label and size, with their bounds."""
    task, number, waiting = TaskContext.get().partitionId(), 0, None

    def block(rows: pa.Table) -> pa.RecordBatch:
        nonlocal number
        size = rows.column("size")[0].as_py()
        unit = _matrix(rows.column("embedding").combine_chunks())
        places = unit @ axes.get(size, np.zeros((size, DIMENSIONS)))
        number += 1
        return pa.RecordBatch.from_pydict({
            "block": pa.array([(task << 32) + number], pa.int64()), "label": pa.array([rows.column("label")[0].as_py()], pa.string()),
            "size": pa.array([size], pa.int32()), "low": [places.min(axis=0).tolist()], "high": [places.max(axis=0).tolist()],
            "nodes": [rows.column("node").to_numpy().tobytes()], "copies": [rows.column("copies").to_numpy().tobytes()],
            "vectors": [unit.tobytes()], "places": [places.tobytes()]})

    for batch in batches:
        rows = pa.Table.from_batches([batch])
        waiting = rows if waiting is None else pa.concat_tables([waiting, rows])
        keys = np.array([hash(k) for k in zip(waiting.column("label").to_pylist(), waiting.column("size").to_pylist())])
        ends = np.append(np.flatnonzero(keys[1:] != keys[:-1]) + 1, len(keys))
        first = 0
        for end in ends:
            while end - first >= BLOCK or (end < len(keys) and end > first):
                last = min(end, first + BLOCK)
                yield block(waiting.slice(first, last - first))
                first = last
        waiting = waiting.slice(first)
    if waiting is not None and len(waiting):
        yield block(waiting)


def _near(a: tuple, b: tuple, cosine: float, width: float, same: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of two sequences ``(first index, vectors, places)`` that are close enough."""
    gap = np.maximum(a[2].min(axis=0) - b[2].max(axis=0), b[2].min(axis=0) - a[2].max(axis=0)).max()
    if gap > width:
        return
    if max(len(a[1]), len(b[1])) > LEAF:
        halves = [[(x[0] + i, x[1][i:j], x[2][i:j]) for i, j in ((0, len(x[1]) // 2), (len(x[1]) // 2, len(x[1]))) if i < j]
                  for x in (a, b)]
        for i, left in enumerate(halves[0]):
            for j, right in enumerate(halves[1]):
                if not same or i <= j:
                    yield from _near(left, right, cosine, width, same and i == j)
        return
    left, right = np.nonzero(a[1] @ b[1].T >= cosine)
    if same:
        left, right = left[left < right], right[left < right]
    yield left + a[0], right + b[0]


def _links(batches: Iterator[pa.RecordBatch], cosine: float, width: float) -> Iterator[pa.RecordBatch]:
    """``(node, root, links)`` per node linked within a pair of blocks."""
    for batch in batches:
        for row in batch.to_pylist():
            same = row["block"] == row["other"]
            sides = []
            for mark in ("", "_b"):
                nodes = np.frombuffer(row["nodes" + mark], np.int64)
                sides.append((nodes, np.frombuffer(row["copies" + mark], np.int64),
                              np.frombuffer(row["vectors" + mark]).reshape(len(nodes), -1),
                              np.frombuffer(row["places" + mark]).reshape(len(nodes), -1)))
            (n1, m1, v1, p1), (n2, m2, v2, p2) = sides
            nodes, shift = (n1, 0) if same else (np.append(n1, n2), len(n1))
            links, parents = np.zeros(len(nodes), np.int64), np.arange(len(nodes))
            for left, right in _near((0, v1, p1), (0, v2, p2), cosine, width, same):
                np.add.at(links, left, m2[right])
                np.add.at(links, right + shift, m1[left])
                parents = merge(parents, left, right + shift)
            some = np.flatnonzero(links)
            yield pa.RecordBatch.from_arrays(
                [pa.array(nodes[some]), pa.array(nodes[parents[some]]), pa.array(links[some])], ["node", "root", "links"])


def near_vectors(vectors: DataFrame, cosine: float = 0.93) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every row of ``vectors``.

    Vectors with the same label link if their cosine is at least ``cosine``. Null labels
    and vectors that are null, empty or all zero, or that hold a null or non-finite
    number, link with nothing; nor do vectors of different lengths. Equal vectors are
    compared once and counted as often as they occur. ``component_id`` is the least
    ``vec_id`` within reach.
    """
    width = sqrt(2 - 2 * cosine) + 1e-9
    usable = F.expr("label IS NOT NULL AND size(embedding) > 0 AND exists(embedding, x -> x <> 0) AND "
                    "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('Infinity'))")
    rows = vectors.select("vec_id", F.when(F.coalesce(usable, F.lit(False)), F.xxhash64("label", "embedding")).alias("node"),
                          F.col("label").cast("string").alias("label"), "embedding")
    nodes = saved(rows.where("node IS NOT NULL").groupBy("node").agg(
        F.first("label").alias("label"), F.first("embedding").alias("embedding"), F.count(F.lit(1)).alias("copies"))
        .withColumn("size", F.size("embedding")), "vectors")
    sample = nodes.select("embedding").orderBy("node").limit(SAMPLE).toArrow().column("embedding").to_pylist()
    axes = {}
    for size in {len(v) for v in sample}:
        some = _matrix(pa.array([v for v in sample if len(v) == size]))
        order = np.linalg.eigh(np.atleast_2d(np.cov(some.T, bias=True)))[1][:, ::-1][:, :DIMENSIONS]
        axes[size] = np.pad(order, ((0, 0), (0, DIMENSIONS - order.shape[1])))
    cells = [f"c{i}" for i in range(DIMENSIONS)]
    kind = nodes.schema["embedding"].dataType.simpleString()
    ordered = nodes.mapInArrow(
        partial(_cells, axes=axes, width=width),
        f"node long, label string, embedding {kind}, copies long, size int, " + ", ".join(f"{c} long" for c in cells)
    ).repartitionByRange("label", "size", *cells, "node").sortWithinPartitions("label", "size", *cells)
    blocks = saved(ordered.drop(*cells).mapInArrow(
        partial(_blocks, axes=axes),
        "block long, label string, size int, low array<double>, high array<double>, nodes binary, copies binary, "
        "vectors binary, places binary"), "blocks")
    bounds = blocks.select("block", "label", "size", "low", "high")
    near = bounds.withColumn("cell", F.explode(F.sequence(
        F.floor(F.col("low")[0] / width) - 1, F.floor(F.col("high")[0] / width) + 1)))
    other = bounds.select(F.col("block").alias("other"), "label", "size", F.col("low").alias("low_b"), F.col("high").alias("high_b"),
                          F.floor(F.col("low")[0] / width).alias("first"), F.explode(F.sequence(
                              F.floor(F.col("low")[0] / width), F.floor(F.col("high")[0] / width))).alias("cell"))
    apart = " OR ".join(f"low[{i}] - high_b[{i}] > {width} OR low_b[{i}] - high[{i}] > {width}" for i in range(DIMENSIONS))
    pairs = (near.join(other, ["label", "size", "cell"]).where("block <= other").where(f"NOT ({apart})")
             .select("block", "other").distinct())
    data = blocks.select("block", "nodes", "copies", "vectors", "places")
    joined = pairs.join(data, "block").join(data.toDF("other", *(f"{c}_b" for c in data.columns[1:])), "other")
    links = saved(joined.mapInArrow(partial(_links, cosine=cosine, width=width), "node long, root long, links long"), "links")
    counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    classes = connected_components(links.select(F.col("node").alias("a"), F.col("root").alias("b")))
    named = (nodes.select("node", "copies").join(counts, "node", "left")
             .join(classes.withColumnRenamed("id", "node"), "node", "left")
             .select("node", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "node").alias("component")))
    ids = rows.groupBy("node").agg(F.min("vec_id").alias("least")).join(named, "node")
    least = ids.groupBy("component").agg(F.min("least").alias("component_id"))
    ids = ids.join(least, "component").select("node", "n_links", "component_id")
    out = rows.select("vec_id", "node").join(ids, "node", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.when(F.col("node").isNull(), F.col("vec_id")).otherwise(F.col("component_id")).alias("component_id"))
    return out.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def embedding_groups(spark: SparkSession, root: str) -> DataFrame:
    """Links and group of every vector."""
    return near_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))
