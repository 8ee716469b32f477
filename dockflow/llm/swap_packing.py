"""Packing of whole documents into as few sequences as possible, by best fit and swaps.

Only documents longer than a sequence are cut. Documents of one length are as good as each
other and sequences with equal contents too, so the search works on kinds of sequences and
how many there are of each, whose number the window bounds whatever the corpus.

Pieces first go to the fullest sequence with room. Then underfull sequences exchange pieces:
one moves over, or one or two are swapped for one, or one for two, always so that the
fuller sequence gains. That raises the sum of squared fills, so the search ends, and drains
the emptiest sequences until some are empty and go.
"""

from __future__ import annotations

import os
from collections import Counter
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.llm.tokens import Plan, packed_by_plan

WINDOW = 4096

#: The pieces in a sequence as sorted pairs (length, how many).
Contents = tuple[tuple[int, int], ...]


def _fill(contents: Contents) -> int:
    return sum(length * n for length, n in contents)


def _changed(contents: Contents, less: tuple[int, ...], more: tuple[int, ...]) -> Contents:
    new = Counter(dict(contents))
    new.subtract(less)
    new.update(more)
    return tuple(sorted((length, n) for length, n in new.items() if n))


def best_fit(counts: np.ndarray, window: int) -> Counter[Contents]:
    """Sequences filled from the longest piece down, each piece where it leaves least room."""
    by_room: dict[int, list[tuple[Contents, int]]] = {}
    for length in np.flatnonzero(counts[1:])[::-1].tolist():
        length += 1
        left = int(counts[length])
        while left:
            room = min((r for r in by_room if r >= length), default=window)
            contents, n = by_room[room].pop() if room in by_room else ((), left)
            if room in by_room and not by_room[room]:
                del by_room[room]
            each = min(room // length, left)
            used = min(n, left // each)
            if n > used and contents:
                by_room.setdefault(room, []).append((contents, n - used))
            by_room.setdefault(room - each * length, []).append((_changed(contents, (), (length,) * each), used))
            left -= used * each
    out: Counter[Contents] = Counter()
    for kinds in by_room.values():
        for contents, n in kinds:
            out[contents] += n
    return out


def _choices(contents: Contents) -> list[tuple[int, ...]]:
    """No piece, any one piece and any two pieces of a sequence."""
    held = dict(contents)
    return [c for size in range(3) for c in combinations_with_replacement(held, size)
            if size < 2 or c[0] != c[1] or held[c[0]] > 1]


class _Underfull:
    """The kinds of sequences with room, and all that each could give in an exchange."""

    def __init__(self, bins: Counter[Contents], window: int):
        self.window = window
        self.bins: Counter[Contents] = Counter()
        self.kinds: list[Contents] = []
        self.at: dict[Contents, int] = {}
        self.choices: list[tuple[int, ...]] = []
        # Per choice: its tokens, its pieces, its kind, and that kind's fill (-1 once it is gone).
        self.table = np.zeros((4, 1024), np.int64)
        for contents, n in bins.items():
            self.add(contents, n)

    def add(self, contents: Contents, n: int) -> None:
        self.bins[contents] += n
        if contents in self.at:
            self._mark(contents, _fill(contents))
            return
        self.at[contents] = len(self.choices)
        new = _choices(contents)
        end = len(self.choices) + len(new)
        if end > self.table.shape[1]:
            self.table = np.concatenate([self.table, np.zeros((4, end), np.int64)], axis=1)
        rows = [[sum(c) for c in new], [len(c) for c in new], len(self.kinds), _fill(contents)]
        for row, values in enumerate(rows):
            self.table[row, len(self.choices) : end] = values
        self.choices += new
        self.kinds.append(contents)

    def remove(self, contents: Contents, n: int) -> None:
        self.bins[contents] -= n
        if not self.bins[contents]:
            del self.bins[contents]
            self._mark(contents, -1)

    def _mark(self, contents: Contents, fill: int) -> None:
        first = self.at[contents]
        self.table[3, first : first + len(_choices(contents))] = fill

    def best_exchange(self, giver: Contents):
        """The exchange that fills a fuller sequence most, as ``(taker, given, returned)``."""
        tokens, size, kind, fill = self.table[:, : len(self.choices)]
        usable = fill >= _fill(giver)
        if self.bins[giver] < 2:
            usable &= kind != kind[self.at[giver]]
        best, found = 0, None
        for gift in _choices(giver)[1:]:
            gain = np.where(usable & (size + len(gift) < 4), sum(gift) - tokens, 0)
            gain[gain > self.window - fill] = 0
            at = int(gain.argmax())
            if gain[at] > best:
                best, found = int(gain[at]), (self.kinds[kind[at]], gift, self.choices[at])
        return found


def swapped(bins: Counter[Contents], window: int, tries: int = 10_000) -> Counter[Contents]:
    """Exchange pieces between underfull sequences until no more of them can be emptied.

    Each exchange takes place in all sequences of the two kinds at once. The search stops
    where no exchange is left, at the least number of sequences that the tokens and the
    pieces longer than half a sequence allow, or after ``tries`` searches for an exchange.
    """
    tokens = sum(_fill(contents) * n for contents, n in bins.items())
    long = sum(n * k for contents, n in bins.items() for length, k in contents if 2 * length > window)
    least = max(-(-tokens // window), long)
    full = Counter({c: n for c, n in bins.items() if _fill(c) == window})
    if bins.total() <= least:
        return bins
    search = _Underfull(bins - full, window)
    waiting, moved = set(search.bins), False
    for _ in range(tries):
        waiting.intersection_update(search.bins)
        if not waiting and moved:
            waiting, moved = set(search.bins), False
        if not waiting or search.bins.total() + full.total() <= least:
            break
        giver = min(waiting, key=lambda contents: (_fill(contents), contents))
        found = search.best_exchange(giver)
        if found is None:
            waiting.remove(giver)
            continue
        taker, given, returned = found
        times = search.bins[giver] // 2 if taker == giver else min(search.bins[giver], search.bins[taker])
        for old, less, more in ((giver, given, returned), (taker, returned, given)):
            search.remove(old, times)
            new = _changed(old, less, more)
            if _fill(new) == window:
                full[new] += times
            elif new:
                search.add(new, times)
                waiting.add(new)
        moved = True
    return full + search.bins


def plan(counts: np.ndarray, window: int = WINDOW) -> Plan:
    """``(times, lengths)`` that use up a histogram of piece lengths in few sequences."""
    bins = swapped(best_fit(counts, window), window)
    return [(n, [length for length, k in contents for _ in range(k)]) for contents, n in sorted(bins.items())]


def packed(docs: DataFrame, tokenizer: str, window: int = WINDOW, end_id: int = 1) -> DataFrame:
    """One row per piece of a document, with its sequence and its offset there.

    Columns: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``. A document
    of up to ``window`` tokens is one piece; a longer one is cut after every ``window``
    tokens. Null and empty texts have the closing id alone. Rows with the same ``doc_id``
    are packed one by one, and an empty table gives no rows.
    """
    found = packed_by_plan(docs, tokenizer, window, end_id, plan)
    return found.select("doc_id", (F.col("start") / window).cast("int").alias("piece"), "start", "length",
                        "ids_crc32", "sequence_id", "offset")


def fewest_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into as few sequences of 4,096 tokens as the search finds."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packed(spark.read.parquet(f"{root}/documents.parquet"), path)
