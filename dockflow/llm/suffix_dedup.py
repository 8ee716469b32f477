"""Removal of long repeated strings with a distributed suffix array.

Sorting every suffix of a corpus would move each byte hundreds of times. Any two equal
strings of the given length agree on one sampled position, that of their rarest-looking
short lead, so only suffixes at leads that occur twice are sorted. They are dealt to
buckets by ranges of their leading bytes, with splitters that Spark samples, and each
bucket sorts its suffixes by one key after the other. Suffixes with one lead always
share a bucket, so the neighbours of a suffix are never across a boundary. The strings
around a lead too common for one bucket are counted by Spark instead.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.llm import textarrays as ta
from dockflow.llm.texts import distinct_texts, text_key

#: Bytes of the lead at which a suffix is sampled.
LEAD = 32
#: Suffixes that a bucket sorts at a time.
SORTED = 1 << 20
#: Places that a lead may have to be sorted in one bucket: some 50 MB of text.
CROWD = 1 << 16


def _samples(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """First and last start of the strings that one lead stands for; the lead and its hash."""
    n = len(data)
    starts = np.arange(max(0, n - length + 1))
    grams = ta.span_hashes(ta.prefix_sums(ta.byte_codes(data)), np.arange(max(0, n - LEAD + 1)),
                           np.arange(LEAD, max(LEAD, n + 1)))
    chosen = ta.sliding_argmin(grams, length - LEAD + 1)
    rows = np.searchsorted(offsets, starts, "right") - 1
    whole = starts + length <= offsets[rows + 1]
    starts, chosen = starts[whole], chosen[whole]
    new = np.ones(len(starts), bool)
    new[1:] = (chosen[1:] != chosen[:-1]) | (starts[1:] != starts[:-1] + 1)
    heads = np.flatnonzero(new)
    last = starts[np.append(heads[1:], len(starts)) - 1] if len(heads) else heads
    return starts[heads], last, chosen[heads], grams[chosen[heads]].view(np.int64)


def _leads(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """``(lead, text_key, at)`` for each sampled position."""
    for batch in batches:
        keys = batch.column("text_key").to_numpy()
        for first, _, data, offsets in ta.text_blocks(batch.column("text")):
            _, _, at, leads = _samples(data, offsets, length)
            at, where = np.unique(at, return_index=True)
            rows = np.searchsorted(offsets, at, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(leads[where]), pa.array(keys[first + rows]), pa.array(at - offsets[rows])],
                ["lead", "text_key", "at"])


def _listed(batch: pa.RecordBatch, length: int) -> Iterator[tuple]:
    """Per block its bytes and, for the listed places, the rows in ``batch``, the row's
    start in the block, first and last start of the strings there, and the lead."""
    for first, end, data, offsets in ta.text_blocks(batch.column("text")):
        low, high, at, _ = _samples(data, offsets, length)
        marks = np.zeros(len(data) + 1, bool)
        for row, places in enumerate(batch.column("places").slice(first, end - first).to_pylist()):
            marks[offsets[row] + np.array(places, np.int64)] = True
        some = marks[at]
        low, high, at = low[some], high[some], at[some]
        rows = np.searchsorted(offsets, low, "right") - 1
        yield data, first + rows, offsets[rows], low, high, at


def _suffixes(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The text around each lead that occurs twice: all strings that it stands for."""
    for batch in batches:
        keys, copies = batch.column("text_key").to_numpy(), batch.column("copies").to_numpy()
        for data, rows, begin, low, high, at in _listed(batch, length):
            text = data.tobytes()
            yield pa.RecordBatch.from_arrays(
                [pa.array([text[a : a + LEAD] for a in at.tolist()], pa.binary()), pa.array(keys[rows]),
                 pa.array(low - begin), pa.array((at - low).astype(np.int32)), pa.array(copies[rows]),
                 pa.array([text[a : b + length] for a, b in zip(low.tolist(), high.tolist())], pa.binary())],
                ["lead", "text_key", "start", "ahead", "copies", "around"])


def _strings(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """``(string, text_key, start, copies)`` for each string that a crowded lead stands for."""
    for batch in batches:
        keys, copies = batch.column("text_key").to_numpy(), batch.column("copies").to_numpy()
        for data, rows, begin, low, high, _ in _listed(batch, length):
            counts = high - low + 1
            starts = np.arange(counts.sum()) + np.repeat(low - np.cumsum(counts) + counts, counts)
            strings = ta.span_hashes(ta.prefix_sums(ta.byte_codes(data)), starts, starts + length)
            rows, begin = np.repeat(rows, counts), np.repeat(begin, counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array(strings.view(np.int64)), pa.array(keys[rows]), pa.array(starts - begin), pa.array(copies[rows])],
                ["string", "text_key", "start", "copies"])


def _repeated(around: list[bytes], ahead: np.ndarray, copies: np.ndarray, length: int) -> list[np.ndarray]:
    """For texts around one lead, which of their strings another suffix starts with too."""
    sizes = np.array([len(t) for t in around]) - length + 1
    out, firsts = np.repeat(copies > 1, sizes), np.cumsum(sizes) - sizes
    if len(around) == 1:
        return [out]
    # Equal strings have their lead at the same distance, so distances are sorted in turn.
    data = np.frombuffer(b"".join(around), np.uint8)
    cuts = np.concatenate([[0], np.cumsum([len(t) for t in around])])
    sums = ta.prefix_sums(ta.byte_codes(data))
    step = max(1, SORTED // len(around))
    for distance in range(0, int(ahead.max()) + 1, step):
        begin = np.maximum(ahead - distance - step + 1, 0)
        stop = np.minimum(ahead - distance + 1, sizes)
        counts = np.maximum(0, stop - begin)
        owner = np.repeat(np.arange(len(around)), counts)
        place = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + begin[owner]
        starts = cuts[owner] + place
        again = equal_suffixes(data, sums, starts, length)
        out[firsts[owner[again]] + place[again]] = True
    return np.split(out, firsts[1:])


def equal_suffixes(data: np.ndarray, sums: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Which suffixes agree with a neighbour in sorted order over ``length`` bytes.

    Multikey sorting: all are sorted by their first eight bytes, and those that tie by
    the rest, which one hash stands for.
    """
    first = np.zeros(len(starts), np.uint64)
    for i in range(8):
        first = first << np.uint64(8) | data[starts + i]
    order = np.argsort(first, kind="stable")
    tied = order[_ties(first[order])]
    rest = ta.span_hashes(sums, starts[tied], starts[tied] + length)
    order = np.argsort(rest, kind="stable")
    out = np.zeros(len(starts), bool)
    out[tied[order[_ties(rest[order])]]] = True
    return out


def _ties(ordered: np.ndarray) -> np.ndarray:
    """Marks of the values that equal a neighbour."""
    same = ordered[1:] == ordered[:-1]
    out = np.zeros(len(ordered), bool)
    out[1:] |= same
    out[:-1] |= same
    return out


def _buckets(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """``(text_key, start, end)`` of the repeated stretches; input is sorted by lead."""
    def stretches(group: list[pa.RecordBatch]) -> pa.RecordBatch:
        rows = pa.Table.from_batches(group)
        around = rows.column("around").to_pylist()
        keys, starts = rows.column("text_key").to_numpy(), rows.column("start").to_numpy()
        # Equal surroundings count once, with all their copies.
        around = list(zip(around, rows.column("ahead").to_pylist()))
        different = {text: i for i, text in enumerate(dict.fromkeys(around))}
        which = np.array([different[text] for text in around])
        copies = np.bincount(which, rows.column("copies").to_numpy()).astype(np.int64)
        ahead = np.zeros(len(different), np.int64)
        ahead[which] = rows.column("ahead").to_numpy()
        found = _repeated([text for text, _ in different], ahead, copies, length)
        runs = []
        for marks in found:
            edges = np.flatnonzero(np.diff(np.concatenate([[False], marks, [False]]).astype(np.int8)))
            runs.append((edges[::2], edges[1::2] - 1 + length))
        counts = np.array([len(runs[i][0]) for i in which])
        shift = np.repeat(starts, counts)
        low = np.concatenate([runs[i][0] for i in which]) if len(which) else shift
        high = np.concatenate([runs[i][1] for i in which]) if len(which) else shift
        return pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(keys, counts)), pa.array(low + shift), pa.array(high + shift)], ["text_key", "start", "end"])

    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        leads = batch.column("lead").to_pylist()
        first = 0
        for i in range(len(leads)):
            if i and leads[i] != leads[i - 1] or not i and waiting and waiting[-1].column("lead")[-1].as_py() != leads[0]:
                if i > first:
                    waiting.append(batch.slice(first, i - first))
                # A lead that only one text holds once has nothing to compare with.
                yield stretches(waiting)
                waiting, first = [], i
        waiting.append(batch.slice(first))
    if waiting:
        yield stretches(waiting)


def _kept(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, sizes, removed, spans = [], [], [], []
        for text, copies, runs in zip(*(batch.column(c).to_pylist() for c in ("text", "copies", "runs"))):
            data = np.frombuffer(text.encode(), np.uint8)
            cover = np.zeros(len(data) + 1, np.int64)
            if copies > 1 and len(data) >= length:
                runs = [{"start": 0, "end": len(data)}]
            for run in runs or ():
                cover[run["start"]] += 1
                cover[run["end"]] -= 1
            gone = np.cumsum(cover[:-1]) > 0
            kept.append(data[~gone].tobytes())
            sizes.append(len(data))
            removed.append(int(gone.sum()))
            spans.append(int((gone[1:] > gone[:-1]).sum() + gone[:1].sum()))
        yield pa.RecordBatch.from_arrays(
            [batch.column("text_key"), pa.array(kept, pa.binary()), *(pa.array(x, pa.int64()) for x in (sizes, removed, spans))],
            ["text_key", "kept", "n_bytes", "n_removed", "n_spans"])


def unrepeated_bytes(docs: DataFrame, length: int = 400, crowd: int = CROWD) -> DataFrame:
    """``(text_key, kept, n_bytes, n_removed, n_spans)`` for each different text of ``docs``.

    A byte of a text's UTF-8 form goes if it lies in a string of ``length`` bytes that
    also starts at another place of the corpus, be it in the same text; all occurrences
    go. ``kept`` has the other bytes. Null texts count as empty, and texts shorter than
    ``length`` stay whole. Strings are compared by 64-bit hashes. Leads with more than
    ``crowd`` places, such as those of a notice in a third of all texts, are not sorted in
    one task: Spark counts their strings, with the same result.
    """
    texts = distinct_texts(docs)
    # All steps read the same columns, so that the texts are shuffled once for all.
    leads = texts.mapInArrow(
        partial(_leads, length=length), "lead long, text_key long, at long")
    common = leads.groupBy("lead").agg(F.count(F.lit(1)).alias("n")).where("n > 1")

    def at_leads(which: str) -> DataFrame:
        places = leads.join(common.where(which).select("lead"), "lead", "left_semi")
        return texts.join(places.groupBy("text_key").agg(F.collect_list("at").alias("places")), "text_key")

    suffixes = at_leads(f"n <= {crowd}").mapInArrow(
        partial(_suffixes, length=length),
        "lead binary, text_key long, start long, ahead int, copies long, around binary")
    sorted_runs = (suffixes.repartitionByRange("lead").sortWithinPartitions("lead")
                   .mapInArrow(partial(_buckets, length=length), "text_key long, start long, end long"))
    strings = at_leads(f"n > {crowd}").mapInArrow(
        partial(_strings, length=length), "string long, text_key long, start long, copies long")
    again = strings.groupBy("string").agg(F.sum("copies").alias("n")).where("n > 1").select("string")
    counted_runs = (strings.where("copies = 1").join(again, "string", "left_semi")
                    .select("text_key", "start", (F.col("start") + length).alias("end")))
    runs = (sorted_runs.unionByName(counted_runs)
            .groupBy("text_key").agg(F.collect_list(F.struct("start", "end")).alias("runs")))
    return texts.join(runs, "text_key", "left").mapInArrow(
        partial(_kept, length=length), "text_key long, kept binary, n_bytes long, n_removed long, n_spans long")


def unrepeated_document_bytes(spark: SparkSession, root: str) -> DataFrame:
    """Per document its bytes, the removed ones, their runs, and a digest of the rest."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    kept = unrepeated_bytes(docs).withColumn("digest", F.unhex(F.sha2("kept", 256))).drop("kept")
    return (docs.select("doc_id", text_key().alias("text_key")).join(kept, "text_key")
            .select("doc_id", "n_bytes", "n_removed", "n_spans", F.lower(F.hex("digest")).alias("kept_sha256")))
