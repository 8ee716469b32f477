"""Stretches of text that repeat the same few words over and over, and texts without them.

A run is a stretch of words in which every word equals the one ``period`` words before, and
which no neighbouring word extends. Periods are searched octave by octave: those from 2^k to
2^(k+1) on overlapping tiles around boundaries 2^k words apart. Any run of four periods
holds the 2^k words after one of its boundaries a second time, one period further on. From
there the words on both sides of the boundary are followed for as long as they repeat, up to
the tile's edge (the values of the boundary's two Z functions). Each tile is solved on its
own. Its fragments are then shuffled by document and period, and those that overlap by a
period are stitched into whole runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from dockflow.llm.texts import saved
from dockflow.llm.textarrays import byte_codes, joined, mixed, prefix_sums, span_hashes, text_blocks, word_bounds

#: Least length of a run, in periods and in words.
PERIODS, WORDS = 4, 6
#: Neighbouring boundaries within so many words share a tile.
TILE = 1024
_FRAGMENTS = "array<struct<period: long, begin: long, finish: long>>"
_RUNS = "array<struct<start: long, length: long, period: long>>"


def _reach(sums: np.ndarray, a: np.ndarray, b: np.ndarray, most: int, back: bool = False) -> np.ndarray:
    """How many words from ``a`` and ``b`` on (or before them) are equal, below twice ``most``."""
    found = np.zeros(len(a), np.int64)
    step = most
    while step:
        low_a, low_b = (a - found - step, b - found - step) if back else (a + found, b + found)
        inside = (low_a >= 0) & (low_b + step < len(sums))
        at = np.flatnonzero(inside)
        same = span_hashes(sums, low_a[at], low_a[at] + step) == span_hashes(sums, low_b[at], low_b[at] + step)
        found[at[same]] += step
        step //= 2
    return found


def _least_factors(n: int) -> np.ndarray:
    """The smallest prime factor of each number up to ``n``."""
    least = np.arange(n + 1)
    for p in range(2, int(n ** 0.5) + 1):
        if least[p] == p:
            multiples = least[p * p :: p]
            multiples[multiples == np.arange(p * p, n + 1, p)] = p
    return least


def _fragments(codes: np.ndarray, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Per octave, the periods, starts and ends of the repeating stretches in its tiles.

    ``codes`` are the words of several texts with a code between them that occurs once.
    """
    sums = prefix_sums(codes)
    factors = _least_factors(max(1, longest // PERIODS))
    octave = 1
    while PERIODS * octave <= longest:
        begins = np.arange(len(codes) - octave + 1)
        heads = span_hashes(sums, begins, begins + octave)
        again = np.flatnonzero(heads[octave:] == np.repeat(heads[::octave], octave)[: max(0, len(heads) - octave)]) + octave
        boundary = (again // octave - 1) * octave
        period = again - boundary
        kept = period * PERIODS <= longest
        again, boundary, period = again[kept], boundary[kept], period[kept]
        left = _reach(sums, boundary, again, octave, back=True)
        right = octave + _reach(sums, boundary + octave, again + octave, octave)
        begin, finish = boundary - left, again + right
        at_edge = (left == 2 * octave - 1) | (right == 3 * octave - 1)
        kept = at_edge | (finish - begin >= np.maximum(WORDS, PERIODS * period))
        # A stretch that also repeats at a part of the distance belongs to that period.
        rest = period.copy()
        while (rest > 1).any():
            prime = factors[rest]
            shorter = np.where(rest > 1, period // prime, 0)
            at = np.flatnonzero(kept & (shorter > 0))
            kept[at[span_hashes(sums, begin[at], finish[at] - shorter[at]) == span_hashes(sums, begin[at] + shorter[at], finish[at])]] = False
            rest = np.where(rest > 1, rest // prime, rest)
        order = np.flatnonzero(kept)
        order = order[np.lexsort((boundary[order], period[order]))]
        period, begin, finish, tile = period[order], begin[order], finish[order], boundary[order] // max(TILE, octave)
        if len(order):
            new = np.append(True, (period[1:] != period[:-1]) | (tile[1:] != tile[:-1]) | (begin[1:] > finish[:-1] - period[1:]))
            firsts = np.flatnonzero(new)
            yield period[firsts], begin[firsts], finish[np.append(firsts[1:], len(new)) - 1]
        octave *= 2


def _repeating(texts: pa.Array) -> pa.Array:
    """Each text's repeating stretches, in words counted from 0."""
    found, rows = [], 0
    for first, end, data, offsets in text_blocks(texts):
        starts, ends, firsts = word_bounds(data, offsets)
        words = span_hashes(prefix_sums(byte_codes(data)), starts, ends)
        lengths = np.diff(firsts)
        # One code that occurs nowhere else after each text, so that no stretch leaves it.
        at = firsts[1:] + np.arange(len(lengths))
        codes = np.empty(len(words) + len(lengths), np.uint64)
        codes[at] = mixed(np.arange(len(at)) + (1 << 40))
        inside = np.ones(len(codes), bool)
        inside[at] = False
        codes[inside] = words
        for period, begin, finish in _fragments(codes, int(lengths.max(initial=0))):
            row = np.searchsorted(at, begin)
            base = firsts[row] + row
            found.append(np.stack([row + first, period, begin - base, finish - base]))
        rows = end
    table = np.concatenate(found, axis=1) if found else np.zeros((4, 0), np.int64)
    table = table[:, np.argsort(table[0], kind="stable")]
    parts = pa.StructArray.from_arrays([pa.array(x) for x in table[1:]], ["period", "begin", "finish"])
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(table[0], np.arange(rows + 1)), pa.int32()), parts)


def _without_repeats(texts: pa.Array, runs: pa.Array) -> pa.Array:
    out = []
    for first, end, data, offsets in text_blocks(texts):
        starts, ends, firsts = word_bounds(data, offsets)
        kept = np.ones(len(starts), bool)
        for row, found in enumerate(runs.slice(first, end - first)):
            for run in found.as_py() or ():
                kept[firsts[row] + run["start"] + run["period"] : firsts[row] + run["start"] + run["length"]] = False
        firsts = np.append(0, np.cumsum(kept))[firsts]
        text, _, stops = joined(data, starts[kept], ends[kept], firsts)
        bounds = np.append(0, stops)[firsts]
        out.append(pa.LargeStringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(text)).cast(pa.string()))
    return pa.concat_arrays(out) if out else pa.array([], pa.string())


def with_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with a column ``runs``: every run of its text, as start, length and period.

    Words are what blanks, tabs and line ends part, counted from 0. A run has at least four
    periods and six words; ``period`` is the smallest, and runs are sorted by start, then
    period. Null, empty and short texts have no runs. Every row is taken by itself, repeated
    rows and ids too. A column ``runs`` of ``docs`` is replaced.
    """
    docs = docs.drop("runs")
    columns = [F.col(c) for c in docs.columns]
    marked = docs.select(F.struct(*columns).alias("row"), F.arrow_udf(_repeating, _FRAGMENTS)(text).alias("fragments"))
    plain = marked.where("size(fragments) = 0").select("row", F.array().cast(_RUNS).alias("runs"))
    # Only texts with repeating stretches are stored and shuffled.
    found = saved(marked.where("size(fragments) > 0").withColumn("nth", F.monotonically_increasing_id()), "repeating-texts")
    by_start = Window.partitionBy("nth", "period").orderBy("begin", "finish")
    before = F.max("finish").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    pieces = (found.select("nth", F.inline("fragments"))
              .withColumn("opens", F.coalesce(F.col("begin") > before - F.col("period"), F.lit(True)).cast("long"))
              .withColumn("run", F.sum("opens").over(by_start)))
    runs = (pieces.groupBy("nth", "period", "run").agg(F.min("begin").alias("start"), F.max("finish").alias("finish"))
            .withColumn("length", F.col("finish") - F.col("start"))
            .where(F.col("length") >= F.greatest(F.lit(WORDS), PERIODS * F.col("period")))
            .groupBy("nth").agg(F.sort_array(F.collect_list(F.struct("start", "length", "period"))).alias("runs")))
    stitched = found.select("nth", "row").join(runs, "nth", "left").select(
        "row", F.coalesce("runs", F.array().cast(_RUNS)).alias("runs"))
    return plain.unionByName(stitched).select("row.*", "runs")


def without_repeats(text: str = "text", runs: str = "runs") -> Column:
    """The words of a text joined by one blank, with only the first period of each run."""
    return F.arrow_udf(_without_repeats, "string")(text, runs)


def run_report(docs: DataFrame) -> DataFrame:
    """Per document: its runs, the one with most repetitions, and hashes of runs and kept words.

    The most repetitions are the greatest length by period; ties go to the smallest start,
    then period. Documents without runs have nulls there, and the hash of no runs.
    """
    found = with_runs(docs.select("doc_id", "text"))
    most = F.aggregate("runs", F.get("runs", F.lit(0)), lambda best, run: F.when(
        run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    return found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), most.alias("most"),
                        F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise("")).alias("listed"),
                        without_repeats().alias("kept")).select(
        "doc_id", "n_runs", "most.start", "most.length", "most.period",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2("listed", 256).alias("runs_sha256"), F.sha2("kept", 256).alias("collapsed_sha256"))
