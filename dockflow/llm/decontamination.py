"""Search for benchmark items inside training documents by q-gram filtering.

An item of n characters that stands in a text with at most k edits shares at least
n + 1 - q - k * q of its q-grams with it, all on diagonals within k of each other. So
q-grams shared with an item are counted in overlapping bands of diagonals; only bands
that reach the bound are aligned. Texts are compared in lower case with white
space as one blank, character by character of their UTF-8 form.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.llm import textarrays as ta
from dockflow.llm.texts import text_key

Q = 12
#: Share of an item's characters that may be edited.
EDITS = 0.05
#: Items are searched in blocks of this many characters, so that an index stays small.
INDEX_CHARS = 4 << 20
_FILTER_BITS = 22


def _plain(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First row, characters and offsets of lower-case texts in plain spacing, block by block."""
    for first, _, data, offsets in ta.text_blocks(texts):
        starts, ends, firsts = ta.word_bounds(data, offsets)
        text, starts, ends = ta.joined(data, starts, ends, firsts)
        yield first, text, np.append(starts, len(text))[firsts]


def _grams(text: np.ndarray, q: int) -> np.ndarray:
    at = np.arange(max(0, len(text) - q + 1))
    return ta.span_hashes(ta.prefix_sums(ta.byte_codes(text)), at, at + q)


class Items:
    """A block of benchmark items and the places of their q-grams."""

    def __init__(self, rows: list[tuple[int, str]], q: int, edits: float):
        self.ids = np.array([r[0] for r in rows], np.int64)
        parts = list(_plain(pa.array([r[1] for r in rows], pa.string())))
        self.texts = [text[a:b] for _, text, cuts in parts for a, b in zip(cuts[:-1], cuts[1:])]
        self.texts = [t[:-1] if len(t) and t[-1] == 32 else t for t in self.texts]
        sizes = np.array([len(t) for t in self.texts], np.int64)
        self.budget = (sizes * edits).astype(np.int64)
        # Where the bound would leave nothing to count, fewer edits are allowed.
        self.budget = np.maximum(0, np.minimum(self.budget, (sizes - q) // q))
        self.needed = np.maximum(1, sizes + 1 - q - self.budget * q)
        grams = [_grams(t, q) for t in self.texts]
        hashes = np.concatenate(grams) if grams else np.zeros(0, np.uint64)
        item = np.repeat(np.arange(len(grams)), [len(g) for g in grams])
        at = np.concatenate([np.arange(len(g)) for g in grams]) if grams else item
        order = np.argsort(hashes, kind="stable")
        self.item, self.at = item[order], at[order]
        self.hashes, self.first, self.count = np.unique(hashes[order], return_index=True, return_counts=True)
        self.q, self.filter = q, np.zeros(1 << _FILTER_BITS, bool)
        self.filter[self.hashes & np.uint64((1 << _FILTER_BITS) - 1)] = True

    def search(self, text: np.ndarray, cuts: np.ndarray) -> list[tuple[int, int, int, int]]:
        """``(row, item, start, edits)`` of the best place of each item found in each row."""
        grams = _grams(text, self.q)
        at = np.flatnonzero(self.filter[grams & np.uint64((1 << _FILTER_BITS) - 1)])
        if not len(at) or not len(self.hashes):
            return []
        slot = np.minimum(np.searchsorted(self.hashes, grams[at]), len(self.hashes) - 1)
        real = self.hashes[slot] == grams[at]
        at, slot = at[real], slot[real]
        rows = np.searchsorted(cuts, at, "right") - 1
        whole = at + self.q <= cuts[rows + 1]
        at, slot, rows = at[whole], slot[whole], rows[whole]
        times = self.count[slot]
        shift = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        place = np.repeat(self.first[slot], times) + shift
        item, rows, at = self.item[place], np.repeat(rows, times), np.repeat(at, times)
        diagonal = at - self.at[place]
        width = self.budget[item] + 1
        band = (diagonal + (1 << 20)) // width
        # A band and the next one together hold any run of diagonals within the budget.
        keys = np.stack([np.append(item, item), np.append(band, band - 1)]).astype(np.int64)
        both = keys[0] << np.int64(40) | keys[1]
        found, counts = np.unique(both, return_counts=True)
        good = found[counts >= self.needed[found >> np.int64(40)]]
        best: dict[tuple[int, int], tuple[int, int]] = {}
        for key in good.tolist():
            j, start = key >> 40, (key & ((1 << 40) - 1)) * int(self.budget[key >> 40] + 1) - (1 << 20)
            middle = start + int(self.budget[j]) + len(self.texts[j]) // 2
            row = int(np.searchsorted(cuts, min(max(middle, 0), len(text) - 1), "right")) - 1
            budget = int(self.budget[j])
            low = max(int(cuts[row]), start - budget)
            high = min(int(cuts[row + 1]), start + 3 * budget + 2 + len(self.texts[j]))
            edits = distance(self.texts[j], text[low:high], budget)
            if edits is not None and edits < best.get((row, j), (budget + 1, 0))[0]:
                best[row, j] = edits, low - int(cuts[row])
        return [(row, j, start, edits) for (row, j), (edits, start) in best.items()]


def distance(item: np.ndarray, region: np.ndarray, budget: int) -> int | None:
    """Fewest edits that turn ``item`` into some part of ``region``; None above ``budget``.

    Only diagonals of the region's slack are aligned, as wide as the region is longer.
    """
    if region.tobytes().find(item.tobytes()) >= 0:
        return 0
    width = max(1, len(region) - len(item) + 1 + 2 * budget)
    padded = np.full(len(item) + width + budget + 1, 255, np.uint8)
    padded[budget : budget + len(region)] = region[: len(padded) - budget]
    steps, row = np.arange(width), np.zeros(width, np.int64)
    for i, char in enumerate(item):
        new = row + (padded[i : i + width] != char)
        new[:-1] = np.minimum(new[:-1], row[1:] + 1)
        row = np.minimum.accumulate(new - steps) + steps
        if row.min() > budget:
            return None
    return int(row.min())


def _blocks(items: DataFrame, q: int, edits: float) -> Iterator[Items]:
    rows, size = [], 0
    for item_id, text in items.select("item_id", F.lower("text").alias("text")).where("text IS NOT NULL").toLocalIterator():
        rows.append((-1 if item_id is None else item_id, text))
        size += len(text)
        if size >= INDEX_CHARS:
            yield Items(rows, q, edits)
            rows, size = [], 0
    yield Items(rows, q, edits)


def _found(batches: Iterator[pa.RecordBatch], items) -> Iterator[pa.RecordBatch]:
    index: Items = items.value
    for batch in batches:
        hits = [(first + row, int(index.ids[j]), start, edits)
                for first, text, cuts in _plain(batch.column("text"))
                for row, j, start, edits in index.search(text, cuts)]
        rows, ids, starts, edits = zip(*hits) if hits else ((), (), (), ())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").take(pa.array(rows, pa.int64())), batch.column("text_key").take(pa.array(rows, pa.int64())),
             *(pa.array(x, pa.int64()) for x in (ids, starts, edits))],
            ["doc_id", "text_key", "item_id", "at", "edits"])


def benchmark_matches(docs: DataFrame, items: DataFrame, q: int = Q, edits: float = EDITS) -> DataFrame:
    """``(doc_id, text_key, item_id, at, edits)`` for each item that stands in a document.

    ``at`` is about where, in characters of the normalised text; ``edits`` is the least
    number of edits over the places where the item stands, at most ``edits`` of its
    length. Items without text or shorter than ``q`` characters match nothing, nor do
    null or empty texts; an item without an id counts as -1. All of ``docs`` is searched
    once for each block of items, whose size is fixed.
    """
    context = docs.sparkSession.sparkContext
    kind = docs.schema["doc_id"].dataType.simpleString()
    out = None
    for block in _blocks(items, q, edits):
        found = docs.select("doc_id", F.lower("text").alias("text"), text_key().alias("text_key")).mapInArrow(
            partial(_found, items=context.broadcast(block)),
            f"doc_id {kind}, text_key long, item_id long, at long, edits long")
        out = found if out is None else out.union(found)
    return out


def without_benchmark_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the documents in which a benchmark item stands."""
    hits = benchmark_matches(docs, items).select(F.col("text_key").alias("_hit")).distinct()
    return docs.join(hits, text_key() == F.col("_hit"), "left_anti")


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every benchmark item found in a document, with its number of edits."""
    return benchmark_matches(
        spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet")
    ).drop("text_key")
