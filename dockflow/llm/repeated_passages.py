"""Removal of word passages that occur more than once in a corpus.

Texts are parsed by recompression: in each round, long runs of one symbol and then
adjacent pairs of symbols get a name that depends on their content alone. Equal
passages are therefore cut at the same places, apart from a few words at either end,
wherever they stand. The phrases at these cuts that occur twice in the corpus reveal
the passages that may repeat; hashes of the full windows there verify them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.llm import textarrays as ta
from dockflow.llm.texts import distinct_texts, text_key

ROUNDS = 3
#: Words at either end of a passage whose cuts can depend on the words around it: a
#: round compares two symbols, of at most 2 ** (ROUNDS - 1) words in the last one.
MARGIN = 2 ** (ROUNDS - 1)
#: Symbols from which on a run gets one name; its words count as periodic.
LONG_RUN = 4


def recompress(codes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words that start a symbol after all rounds, and words in periodic stretches."""
    n = len(codes)
    names, starts, rows = codes, np.arange(n), rows
    periodic = np.zeros(n + 1, np.int32)
    for turn in range(ROUNDS):
        joined = (names[1:] == names[:-1]) & (rows[1:] == rows[:-1])
        heads = np.flatnonzero(np.concatenate([[True], ~joined]))
        lengths = np.diff(np.append(heads, len(names)))
        if (lengths >= LONG_RUN).any():
            stops = np.append(starts, n)
            long = lengths >= LONG_RUN
            np.add.at(periodic, starts[heads[long]], 1)
            np.add.at(periodic, stops[heads[long] + lengths[long]], -1)
            stays = np.ones(len(names), bool)
            stays[np.repeat(long, lengths)] = False
            stays[heads[long]] = True
            names = names.copy()
            names[heads[long]] = ta.mixed(names[heads[long]] + lengths[long].astype(np.uint64))
            names, starts, rows = names[stays], starts[stays], rows[stays]
        side = (ta.mixed(names + np.uint64(turn + 1)) & np.uint64(1)).astype(bool)
        pairs = np.flatnonzero(side[:-1] & ~side[1:] & (rows[1:] == rows[:-1]))
        names = names.copy()
        names[pairs] = ta.mixed(names[pairs] * np.uint64(3) + names[pairs + 1])
        stays = np.ones(len(names), bool)
        stays[pairs + 1] = False
        names, starts, rows = names[stays], starts[stays], rows[stays]
    cuts = np.zeros(n, bool)
    cuts[starts] = True
    return cuts, np.cumsum(periodic[:-1]) > 0


class Words:
    """The words of a block of texts, and the phrase that stands for each window."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, window: int):
        self.starts, self.ends, self.first = ta.word_bounds(data, offsets)
        self.n, self.window = len(self.starts), window
        self.rows = np.repeat(np.arange(len(offsets) - 1), np.diff(self.first))
        self.data = data
        # Windows lie within one text.
        at = np.arange(max(0, self.n - window + 1))
        self.windows = at[self.rows[at] == self.rows[at + window - 1]] if len(at) else at

    @cached_property
    def codes(self) -> np.ndarray:
        return ta.span_hashes(ta.prefix_sums(ta.byte_codes(self.data)), self.starts, self.ends)

    @cached_property
    def sums(self) -> np.ndarray:
        return ta.prefix_sums(self.codes)

    def phrases(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each window the start of its phrase, and whether it must be checked anyway;
        also the phrases' hashes by word."""
        length = self.window // 7
        places = self.window - MARGIN - max(MARGIN, length) + 1
        cuts, periodic = recompress(self.codes, self.rows)
        at = np.arange(self.n)
        # They only propose windows to check, so 48 bits do, and travel lighter.
        grams = ta.span_hashes(self.sums, at, np.minimum(at + length, self.n)) >> np.uint64(16)
        ranked = np.where(cuts, grams << np.uint64(16), np.uint64(2 ** 64 - 1))
        chosen = ta.sliding_argmin(ranked, places)[self.windows + MARGIN] if len(self.windows) else self.windows
        seen = np.concatenate([[0], np.cumsum(periodic)])
        anyway = (seen[self.windows + self.window] > seen[self.windows]) | ~cuts[chosen]
        return chosen, anyway, grams

    def hashes(self, windows: np.ndarray) -> np.ndarray:
        return ta.span_hashes(self.sums, windows, windows + self.window)


def _phrases(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """``(phrase, text_key, at)``: each phrase that stands for a window, once per place.

    A text with windows that no phrase can stand for also gives its own key, twice, at -1:
    that counts as a common phrase, so the text stays, and no two texts share it.
    """
    for batch in batches:
        keys = batch.column("text_key").to_numpy(zero_copy_only=False)
        for first, _, data, offsets in ta.text_blocks(batch.column("text")):
            words = Words(data, offsets, window)
            if len(words.windows):
                chosen, anyway, grams = words.phrases()
                chosen = np.unique(chosen)
                odd = np.repeat(np.unique(words.rows[words.windows[anyway]]), 2)
                rows = words.rows[chosen]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.append(grams[chosen].view(np.int64), keys[first + odd])),
                     pa.array(keys[first + np.append(rows, odd)]),
                     pa.array(np.append(chosen - words.first[rows], np.full(len(odd), -1)).astype(np.int32))],
                    ["phrase", "text_key", "at"])


def _flags(column: pa.Array, first: int, end: int, starts: np.ndarray, n: int) -> np.ndarray:
    """Marks of the places listed per row, in the numbering of a block."""
    lists = column.slice(first, end - first)
    flat = lists.flatten().to_numpy(zero_copy_only=False)
    rows = np.repeat(np.arange(end - first), np.nan_to_num(
        pa.compute.list_value_length(lists).to_numpy(zero_copy_only=False)).astype(np.int64))
    marks = np.zeros(n, bool)
    marks[(starts[rows] + flat)[flat >= 0]] = True
    return marks


def _windows(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """``(passage, text_key, at, copies)`` for each window that may occur again."""
    for batch in batches:
        keys = batch.column("text_key").to_numpy(zero_copy_only=False)
        copies = batch.column("copies").to_numpy(zero_copy_only=False)
        for first, end, data, offsets in ta.text_blocks(batch.column("text")):
            words = Words(data, offsets, window)
            if not len(words.windows):
                continue
            chosen, anyway, _ = words.phrases()
            shared = _flags(batch.column("places"), first, end, words.first, words.n)
            at = words.windows[anyway | shared[chosen]]
            rows = words.rows[at]
            yield pa.RecordBatch.from_arrays(
                [pa.array(words.hashes(at).view(np.int64)), pa.array(keys[first + rows]),
                 pa.array((at - words.first[rows]).astype(np.int32)), pa.array(copies[first + rows])],
                ["passage", "text_key", "at", "copies"])


def _kept(batches: Iterator[pa.RecordBatch], window: int, spaced: bool) -> Iterator[pa.RecordBatch]:
    """``(text_key, kept, n_words, n_removed)``: each text without its covered words."""
    for batch in batches:
        copies = batch.column("copies").to_numpy(zero_copy_only=False)
        for first, end, data, offsets in ta.text_blocks(batch.column("text")):
            words = Words(data, offsets, window)
            marks = _flags(batch.column("places"), first, end, words.first, words.n)
            marks[words.windows[copies[first + words.rows[words.windows]] > 1]] = True
            cover = np.zeros(words.n + window + 1, np.int32)
            at = np.flatnonzero(marks)
            cover[at] += 1
            cover[at + window] -= 1
            stays = np.cumsum(cover)[: words.n] == 0
            kept, rows = np.flatnonzero(stays), words.rows[stays]
            inside = np.zeros(len(data) + 1, np.int8)
            np.add.at(inside, words.starts[kept], 1)
            np.add.at(inside, words.ends[kept], -1)
            inside = np.cumsum(inside[:-1], dtype=np.int8).astype(bool)
            blanks = words.starts[kept[1:][rows[1:] == rows[:-1]]] - 1
            inside[blanks] = True
            data = data.copy()
            data[blanks] = 32
            sizes = np.concatenate([[0], np.cumsum(inside)])[offsets]
            counts = np.diff(words.first)
            text = pa.LargeStringArray.from_buffers(
                len(offsets) - 1, pa.py_buffer(sizes.astype(np.int64)), pa.py_buffer(data[inside]))
            removed = counts - np.bincount(rows, minlength=len(counts))
            text = text.cast(pa.string())
            if spaced:
                text = pa.compute.if_else(pa.array(removed == 0), batch.column("text").slice(first, end - first), text)
            yield pa.RecordBatch.from_arrays(
                [batch.column("text_key").slice(first, end - first), text, pa.array(counts), pa.array(removed)],
                ["text_key", "kept", "n_words", "n_removed"])


def unrepeated_texts(docs: DataFrame, window: int = 35, spaced: bool = False) -> DataFrame:
    """``(text_key, kept, n_words, n_removed)`` for each different text of ``docs``.

    Words are separated by ASCII white space and compared as they stand. A word goes
    if it lies in ``window`` consecutive words that also start at another place of the
    corpus, be it in the same text; all occurrences go. ``kept`` has the other words,
    joined by one blank; with ``spaced``, texts that lose nothing keep their own white
    space. Null and empty texts have no words; texts shorter than
    ``window`` stay whole. Windows are compared by 64-bit hashes.
    """
    if window < 4 * MARGIN:
        raise ValueError(f"window must be at least {4 * MARGIN} words")
    texts = distinct_texts(docs)
    # All steps read the same columns, so that the texts are shuffled once for all.
    phrases = texts.mapInArrow(
        partial(_phrases, window=window), "phrase long, text_key long, at int")
    common = phrases.groupBy("phrase").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("phrase")
    places = (phrases.join(common, "phrase", "left_semi")
              .groupBy("text_key").agg(F.collect_list("at").alias("places")))
    windows = texts.join(places, "text_key", "left").where("places IS NOT NULL").mapInArrow(
        partial(_windows, window=window), "passage long, text_key long, at int, copies long")
    repeated = windows.groupBy("passage").agg(F.sum("copies").alias("n")).where("n > 1").select("passage")
    found = (windows.where("copies = 1").join(repeated, "passage", "left_semi")
             .groupBy("text_key").agg(F.collect_list("at").alias("places")))
    return texts.join(found, "text_key", "left").mapInArrow(
        partial(_kept, window=window, spaced=spaced), "text_key long, kept string, n_words long, n_removed long")


def without_repeated_passages(docs: DataFrame, window: int = 35) -> DataFrame:
    """``docs`` with each text reduced to its unrepeated words; texts left empty go.

    A text that shared nothing keeps its exact characters. ``n_chars`` follows the text
    where the table has that column.
    """
    kept = unrepeated_texts(docs, window, spaced=True).where("n_removed = 0 OR kept <> ''").select(
        F.col("text_key").alias("_key"), F.col("kept").alias("_kept"))
    # The texts come back through the join, so the table's own copy of them need not move.
    out = docs.withColumn("_at", text_key()).drop("text").join(kept, F.col("_at") == F.col("_key"))
    out = out.withColumn("text", F.col("_kept"))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return out.select(docs.columns)


def unrepeated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Per document the number of words, of removed words, and a digest of the rest."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    kept = unrepeated_texts(docs).select("text_key", "n_words", "n_removed", F.unhex(F.sha2("kept", 256)).alias("digest"))
    return (docs.select("doc_id", text_key().alias("text_key")).join(kept, "text_key")
            .select("doc_id", "n_words", "n_removed", F.lower(F.hex("digest")).alias("kept_sha256")))
