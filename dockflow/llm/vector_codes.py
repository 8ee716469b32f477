"""Compression of vectors to short codes by product quantisation, exact in integers.

Vectors are cut into equal parts, and each part is replaced by the number of the nearest
entry of its part's codebook. The codebooks come from rounds of Lloyd's algorithm that
compare trees with trees: each block of vectors keeps, for every part, a tree of boxes with
the sums of the points inside, and the entries form a tree too. Bounds on the distance
between two boxes rule out most combinations, a box whose points all have the same nearest
entry is counted by its stored sum, and only points in boxes near a border between entries
are measured one by one. All arithmetic is in whole numbers, so the result doesn't depend
on how the vectors are spread over tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.llm.texts import saved

PARTS, ENTRIES, ROUNDS, SCALE = 8, 16, 6, 4096
#: Components from here on have no code; below, squared distances fit 64 bits.
LARGEST = 2.0 ** 13
#: Points in a box that isn't divided further, and numbers in a block of vectors.
LEAF, BLOCK = 16, 1 << 21


@dataclass
class Tree:
    """Points in an order in which every box is a range, and the boxes level by level."""

    points: np.ndarray
    order: np.ndarray
    levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]]  # Least and greatest corners, sums.

    @staticmethod
    def starts(n: int, level: int) -> np.ndarray:
        return np.arange((1 << level) + 1) * n >> level

    @classmethod
    def over(cls, points: np.ndarray, order: np.ndarray, depth: int) -> Tree:
        """The tree of points that are already in order."""
        levels = []
        for level in range(depth + 1):
            at = cls.starts(len(points), level)[:-1]
            levels.append((np.minimum.reduceat(points, at), np.maximum.reduceat(points, at), np.add.reduceat(points, at)))
        return cls(points, order, levels)

    @classmethod
    def grown(cls, points: np.ndarray, leaf: int) -> Tree:
        """Halve each box across its widest side until it holds fewer than two leaves."""
        n = len(points)
        depth = max(0, (n // leaf).bit_length() - 1)
        order = np.arange(n)
        for level in range(depth):
            at = cls.starts(n, level)
            here = points[order]
            widest = (np.maximum.reduceat(here, at[:-1]) - np.minimum.reduceat(here, at[:-1])).argmax(axis=1)
            box = np.repeat(np.arange(1 << level), np.diff(at))
            order = order[np.lexsort((here[np.arange(n), widest[box]], box))]
        return cls.over(points[order], order, depth)


def _squares(sides: np.ndarray) -> np.ndarray:
    return (sides * sides).sum(axis=1)


def nearest(tree: Tree, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The nearest entry of each point in tree order, and each entry's sum and count.

    Ties go to the entry with the lower number.
    """
    n, (k, width) = len(tree.points), entries.shape
    # Whole powers of two keep the entries' tree regular; a repeated last entry never wins.
    padded = entries[np.minimum(np.arange(1 << (k - 1).bit_length()), k - 1)]
    codes = Tree.grown(padded, 1)
    depth, last = len(tree.levels) - 1, len(codes.levels) - 1
    owner = np.zeros(n, np.int64)
    sums, counts = np.zeros((len(padded), width), np.int64), np.zeros(len(padded), np.int64)
    open_ = np.ones((1, 1), bool)
    for step in range(max(depth, last) + 1):
        level, single = min(step, depth), step >= last
        low, high, inside = tree.levels[level]
        low_e, high_e, _ = codes.levels[min(step, last)]
        p, e = np.nonzero(open_)
        near = _squares(np.maximum(0, np.maximum(low_e[e] - high[p], low[p] - high_e[e])))
        far = _squares(np.maximum(high[p] - low_e[e], high_e[e] - low[p]))
        bound = np.full(len(open_), np.iinfo(np.int64).max)
        np.minimum.at(bound, p, far)
        keep = near <= bound[p]
        if single:
            # An entry that is farther than a promising one from every corner of a box is
            # farther from all of its points.
            middle = _squares(low_e[e] - (low[p] + high[p]) / 2)
            first = np.lexsort((middle, p))
            first = first[np.append(True, p[first][1:] != p[first][:-1])] if len(p) else first
            rival = np.zeros(len(open_), np.int64)
            rival[p[first]] = e[first]
            a, b = low_e[rival[p]], low_e[e]
            side = b - a
            gain = (2 * np.where(side > 0, high[p], low[p]) * side + a * a - b * b).sum(axis=1)
            keep &= gain >= 0
        open_ = np.zeros_like(open_)
        open_[p[keep], e[keep]] = True
        if single:
            whole = np.flatnonzero(open_.sum(axis=1) == 1)
            entry = codes.order[open_[whole].argmax(axis=1)]
            at = Tree.starts(n, level)
            sizes = at[whole + 1] - at[whole]
            np.add.at(sums, entry, inside[whole])
            np.add.at(counts, entry, sizes)
            owner[np.repeat(at[whole] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())] = np.repeat(entry, sizes)
            open_[whole] = False
        if step < depth:
            open_ = np.repeat(open_, 2, axis=0)
        if step < last:
            open_ = np.repeat(open_, 2, axis=1)
    # What is left are points in small boxes near a border: measure them one by one.
    left = np.repeat(open_, np.diff(Tree.starts(n, depth)), axis=0)
    left[:, codes.order] = left.copy()
    best = np.full(n, np.iinfo(np.int64).max)
    for entry in range(len(padded)):
        at = np.flatnonzero(left[:, entry])
        distance = _squares(tree.points[at] - padded[entry])
        closer = distance < best[at]
        owner[at[closer]], best[at[closer]] = entry, distance[closer]
    border = np.flatnonzero(left.any(axis=1))
    np.add.at(sums, owner[border], tree.points[border])
    np.add.at(counts, owner[border], 1)
    return owner, sums[:k], counts[:k]


def _grown(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    """One row per block of vectors: their ids and labels, and the trees of all parts."""
    for batch in batches:
        values = batch.column(2).flatten().to_numpy().astype(float)
        points = np.floor(values * SCALE).astype(np.int64).reshape(len(batch), -1)
        rows = max(1, BLOCK // max(1, points.shape[1]))
        for first in range(0, len(batch), rows):
            block = points[first : first + rows]
            orders = [Tree.grown(part, LEAF).order for part in np.split(block, parts, axis=1)]
            size = pa.array([0, len(block)], pa.int32())
            yield pa.RecordBatch.from_arrays(
                [*(pa.ListArray.from_arrays(size, batch.column(i).slice(first, rows)) for i in (0, 1)),
                 pa.array([block.astype("<i4").tobytes()]), pa.array([np.stack(orders).astype("<i4").tobytes()])],
                ["vec_ids", "labels", "points", "orders"])


def _trees(batch: pa.RecordBatch, parts: int) -> Iterator[tuple[int, list[Tree]]]:
    for row in range(len(batch)):
        orders = np.frombuffer(batch.column("orders")[row].as_py(), "<i4").reshape(parts, -1)
        points = np.frombuffer(batch.column("points")[row].as_py(), "<i4").astype(np.int64).reshape(orders.shape[1], -1)
        depth = max(0, (len(points) // LEAF).bit_length() - 1)
        yield row, [Tree.over(part[order], order, depth) for part, order in zip(np.split(points, parts, axis=1), orders)]


def _sums(batches: Iterator[pa.RecordBatch], books) -> Iterator[pa.RecordBatch]:
    """Per part and entry, the count and the sum of each component of its points."""
    parts, entries, width = books.value.shape
    total = np.zeros((parts, entries, width + 1), np.int64)
    for batch in batches:
        for _, trees in _trees(batch, parts):
            for part, tree in enumerate(trees):
                _, sums, counts = nearest(tree, books.value[part])
                total[part, :, :width] += sums
                total[part, :, width] += counts
    where = np.argwhere(total)
    yield pa.RecordBatch.from_arrays([*(pa.array(x) for x in where.T), pa.array(total[tuple(where.T)])],
                                     ["part", "entry", "position", "total"])


def _coded(batches: Iterator[pa.RecordBatch], books) -> Iterator[pa.RecordBatch]:
    parts = len(books.value)
    for batch in batches:
        for row, trees in _trees(batch, parts):
            found = np.zeros((len(trees[0].order), parts), np.uint8)
            error = np.zeros(len(found), np.int64)
            for part, tree in enumerate(trees):
                owner, _, _ = nearest(tree, books.value[part])
                found[tree.order, part] = owner
                error[tree.order] += _squares(tree.points - books.value[part][owner])
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_ids")[row].values, batch.column("labels")[row].values,
                 pa.array([x.tobytes().hex() for x in found]), pa.array(error)], ["vec_id", "label", "code", "error"])


def codebooks_and_codes(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES,
                        rounds: int = ROUNDS) -> tuple[np.ndarray | None, DataFrame]:
    """The codebooks, as ``parts x entries x width`` whole numbers, and each vector's code.

    Components count as whole 4,096ths, rounded down. The codebooks start as the parts of
    the vectors with the smallest ``vec_id`` (of equal ids, the smallest vectors); of fewer
    than ``entries`` vectors they have as many entries. An entry that no part is nearest to
    stays as it is. The codes come as ``vec_id, label, code, error``: two hexadecimal digits
    a part, and the squared distance to the vector that they stand for. Rows whose vector
    is null or holds null, non-finite or huge components (8,192 or more) are left out, and
    so are those that have another length than the first. Without any row left the
    codebooks are None.
    """
    spark = vectors.sparkSession
    usable = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < LARGEST, F.lit(False)))
    rows = vectors.select("vec_id", "label", "embedding").where(F.col("embedding").isNotNull() & (F.size("embedding") > 0) & usable)
    first = [r.embedding for r in rows.orderBy("vec_id", "embedding").limit(entries).collect()]
    kinds = {name: rows.schema[name].dataType.simpleString() for name in ("vec_id", "label")}
    codes_schema = f"vec_id {kinds['vec_id']}, label {kinds['label']}, code string, error long"
    if not first:
        return None, spark.createDataFrame([], codes_schema)
    size = len(first[0])
    if size % parts:
        raise ValueError(f"vectors of {size} components can't be cut into {parts} equal parts")
    start = np.floor(np.array([v for v in first if len(v) == size], float) * SCALE).astype(np.int64)
    books = np.stack(np.split(start, parts, axis=1))
    blocks = saved(rows.where(F.size("embedding") == size).mapInArrow(
        partial(_grown, parts=parts),
        f"vec_ids array<{kinds['vec_id']}>, labels array<{kinds['label']}>, points binary, orders binary"), "vector-trees")
    for _ in range(rounds):
        sums = blocks.mapInArrow(partial(_sums, books=spark.sparkContext.broadcast(books)),
                                 "part long, entry long, position long, total long")
        total = np.zeros((*books.shape[:2], books.shape[2] + 1), np.int64)
        # As many rows as the codebooks have numbers.
        for part, entry, position, n in sums.groupBy("part", "entry", "position").agg(F.sum("total")).collect():
            total[part, entry, position] = n
        counts = total[:, :, -1:]
        books = np.where(counts > 0, total[:, :, :-1] // np.maximum(counts, 1), books)
    return books, blocks.mapInArrow(partial(_coded, books=spark.sparkContext.broadcast(books)), codes_schema)


def vector_codes(spark: SparkSession, root: str) -> DataFrame:
    """The code of every vector, its error, that of its label, and a hash of the codebooks."""
    books, codes = codebooks_and_codes(spark.read.parquet(f"{root}/embeddings.parquet"))
    codes = saved(codes, "vector-codes")
    by_label = codes.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    numbers = "" if books is None else ",".join(map(str, books.ravel().tolist()))
    return (codes.join(by_label, F.col("label").eqNullSafe(F.col("of_label")))
            .select("vec_id", "code", "error", "label_error",
                    F.lit(hashlib.sha256(numbers.encode()).hexdigest()).alias("codebooks_sha256")))
