"""Packing of tokenised documents into fixed-length training sequences.

Documents are cut into whole windows and a remainder. What remains is a histogram of
piece lengths, bounded by the window whatever the corpus. Shallow combinations of
lengths that fill a window are enumerated, non-negative least squares finds how often
each should repeat to use up the histogram, the counts are rounded down, and a greedy
pass packs the residual. Pieces then find their sequence by their rank among those of
their length, so no task ever holds more than its own rows.
"""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from dockflow.llm.tokens import packed_by_plan

WINDOW = 4096


def combinations(counts: np.ndarray, window: int, choices: int = 24) -> np.ndarray:
    """Rows of one to three lengths, zero-padded, that fill ``window`` and all occur.

    For each length these are its complement and, for up to ``choices`` second lengths
    spread over the histogram, the exact third one.
    """
    here = np.flatnonzero(counts)
    rows = [np.stack([here[here == window]] + 2 * [0 * here[here == window]], axis=1)]
    rest = window - here
    pair = (rest > 0) & (rest <= here) & (counts[rest] > 0)
    rows.append(np.stack([here[pair], rest[pair], 0 * rest[pair]], axis=1))
    if len(here):
        order = here[np.argsort(-counts[here], kind="stable")][: choices // 2]
        seconds = np.unique(np.append(order, here[np.linspace(0, len(here) - 1, choices // 2).astype(int)]))
        a, b = np.repeat(here, len(seconds)), np.tile(seconds, len(here))
        c = window - a - b
        good = (c > 0) & (counts[np.clip(c, 0, window)] > 0)
        rows.append(np.stack([a[good], b[good], c[good]], axis=1))
    return np.unique(-np.sort(-np.concatenate(rows), axis=1), axis=0)


def repeats(counts: np.ndarray, combos: np.ndarray, steps: int = 400) -> np.ndarray:
    """Non-negative least squares: how often to use each combination to match ``counts``.

    Accelerated projected gradient steps; the system is sparse, three entries a column.
    """
    target = counts.astype(float)
    target[0] = 0
    used = np.bincount(combos.ravel(), minlength=len(counts))
    used[0] = 0
    scale = 1 / max(1, 3 * used.max())
    x = y = np.zeros(len(combos))
    t = 1.0
    for _ in range(steps):
        made = np.bincount(combos.ravel(), np.repeat(y, 3), len(counts))
        made[0] = 0
        new = np.maximum(0, y - scale * (made - target)[combos].sum(axis=1))
        t, last = (1 + (1 + 4 * t * t) ** 0.5) / 2, t
        y, x = new + (last - 1) / t * (new - x), new
    return x


def plan(counts: np.ndarray, window: int = WINDOW) -> list[tuple[int, list[int]]]:
    """``(times, lengths)`` that use up a histogram of piece lengths exactly."""
    left = counts.astype(np.int64).copy()
    left[0] = 0
    out = []

    def use(lengths: list[int], times: int) -> None:
        for length in lengths:
            left[length] -= times
        out.append((times, lengths))

    combos = combinations(left, window)
    wanted = np.floor(repeats(left, combos) + 1e-6).astype(np.int64) if len(combos) else []
    for j in np.argsort(-np.asarray(wanted), kind="stable"):
        lengths = [int(x) for x in combos[j] if x]
        times = min(int(wanted[j]), *(int(left[x]) // lengths.count(x) for x in lengths))
        if times > 0:
            use(lengths, times)
    while left.any():
        # The longest piece, then again and again the longest that still fits.
        lengths, room, rest = [], window, left.copy()
        while room > 0 and (fits := np.flatnonzero(rest[: room + 1])).size:
            lengths.append(int(fits[-1]))
            rest[fits[-1]] -= 1
            room -= lengths[-1]
        use(lengths, min(int(left[x]) // lengths.count(x) for x in set(lengths)))
    return out


def packed(docs: DataFrame, tokenizer: str, window: int = WINDOW, end_id: int = 2) -> DataFrame:
    """One row per piece of a document, with its sequence and its offset there.

    Columns: ``doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset``. Every
    token lies in one piece; pieces of a sequence follow each other from offset 0. An
    empty table gives no rows.
    """
    return packed_by_plan(docs, tokenizer, window, end_id, plan)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 4,096 tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packed(spark.read.parquet(f"{root}/documents.parquet"), path)
