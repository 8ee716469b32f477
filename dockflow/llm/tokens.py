"""Token ids of whole documents, cut into pieces that fit a training window.

Most of a corpus is made of few different words, so every Python worker keeps the ids of
words it has met, also from one task to the next. A new word that is plain letters and
closing marks reaches the library as these two parts, which it would separate anyway, with
all other such words in one call. The rest go through the whole tokenizer one by one.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from dockflow.llm.texts import saved

#: How often a sequence is made, and the lengths of its pieces in order.
Plan = list[tuple[int, list[int]]]

#: Words whose ids a worker remembers; beyond that it starts anew.
REMEMBERED = 1_000_000
#: Latin letters, then marks other than the apostrophe, which can belong to a letter.
_PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")


class _WordIds:
    """The token ids of white-space separated words, as little-endian 32-bit bytes."""

    def __init__(self, source: str):
        self.ids: dict[str, bytes] = {}
        self.whole = Tokenizer.from_str(source)
        self.by_part = Tokenizer.from_str(source)
        self.by_part.normalizer = None
        self.by_part.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        suffix = self.whole.model.end_of_word_suffix
        self.closes = np.zeros(self.whole.get_vocab_size(), bool)
        self.closes[[n for token, n in self.whole.get_vocab().items() if token.endswith(suffix)]] = True

    def learn(self, words: set[str]) -> None:
        if len(self.ids) + len(words) > REMEMBERED:
            self.ids.clear()
        plain, parts, counts, others = [], [], [], []
        for word in words.difference(self.ids):
            match = _PLAIN.fullmatch(word)
            if match is None:
                others.append(word)
                continue
            letters, marks = match.groups()
            plain.append(word)
            parts.append(letters)
            if marks:
                parts.append(marks)
            counts.append(2 if marks else 1)
        if plain:
            found = self.by_part.encode_batch_fast([" ".join(parts).lower()], add_special_tokens=False)
            ids = np.array(found[0].ids, "<u4")
            ends = np.flatnonzero(self.closes[ids]) + 1
            stops = (4 * ends[np.cumsum(counts) - 1]).tolist()
            data = ids.tobytes()
            for word, start, stop in zip(plain, [0, *stops], stops):
                self.ids[word] = data[start:stop]
        for word, found in zip(others, self.whole.encode_batch_fast(others, add_special_tokens=False)):
            self.ids[word] = array("I", found.ids).tobytes()


#: The words this worker knows, by tokenizer.
_known: dict[int, _WordIds] = {}


def _words_of(source: str) -> _WordIds:
    key = hash(source)
    if key not in _known:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        _known.clear()
        _known[key] = _WordIds(source)
    return _known[key]


def _pieces(batches: Iterator[pa.RecordBatch], source, window: int, end_id: int) -> Iterator[pa.RecordBatch]:
    known = _words_of(source.value)
    end = array("I", [end_id]).tobytes()
    for batch in batches:
        ids, texts = batch.column(0), batch.column(1)
        for first in range(0, len(batch), 256):
            rows, starts, lengths, sums, totals = [], [], [], [], []
            split = [(t or "").replace("\n", " ").split(" ") for t in texts.slice(first, 256).to_pylist()]
            known.learn(set().union(*split))
            word_ids = known.ids.__getitem__
            for row, words in enumerate(split, first):
                tokens = b"".join(map(word_ids, words)) + end
                total = len(tokens) // 4
                for start in range(0, total, window):
                    piece = tokens[4 * start : 4 * (start + window)]
                    rows.append(row)
                    starts.append(start)
                    lengths.append(len(piece) // 4)
                    sums.append(zlib.crc32(piece))
                    totals.append(total)
            yield pa.RecordBatch.from_arrays(
                [ids.take(pa.array(rows)), *(pa.array(x, pa.int64()) for x in (starts, lengths, sums, totals))],
                ["doc_id", "start", "length", "ids_crc32", "doc_tokens"])


def pieces(docs: DataFrame, tokenizer: str, window: int, end_id: int) -> DataFrame:
    """Each document's token ids, closed by ``end_id``, cut into windows and a remainder.

    ``tokenizer`` is the path of a tokenizer file whose tokens never span white space and
    which keeps letters and marks apart. The names of special tokens in a text give those
    tokens. A null or empty text has the closing id alone.
    """
    with open(tokenizer, encoding="utf-8") as file:
        source = docs.sparkSession.sparkContext.broadcast(file.read())
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        partial(_pieces, source=source, window=window, end_id=end_id),
        f"doc_id {kind}, start long, length long, ids_crc32 long, doc_tokens long")


def ranked_in_length(cut: DataFrame, per_lot: int = 1_000_000) -> DataFrame:
    """Pieces with their ``rank``, from 0, among the pieces of their length.

    ``cut`` is a stored table with a column ``place`` that no two pieces share. Each length
    is numbered in as many lots as its table needs, so no length is a hot key.
    """
    lots = max(8, -(-cut.count() // per_lot))
    dealt = cut.withColumn("lot", F.pmod("place", F.lit(lots)))
    sizes = dealt.groupBy("length", "lot").count()
    earlier = F.expr("sum(count) OVER (PARTITION BY length ORDER BY lot ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)")
    before = sizes.select("length", "lot", F.coalesce(earlier, F.lit(0)).alias("before"))
    within = F.expr("row_number() OVER (PARTITION BY length, lot ORDER BY place) - 1")
    return (dealt.withColumn("within", within).join(before, ["length", "lot"])
            .withColumn("rank", F.col("within") + F.col("before")).drop("lot", "within", "before", "place"))


def _places(plan: Plan, window: int) -> tuple[np.ndarray, ...]:
    """Per length and first rank: the sequence that takes it, and the offset there."""
    taken, rows, sequence = np.zeros(window + 1, np.int64), [], 0
    for times, lengths in plan:
        offset = 0
        for length in lengths:
            rows.append((length, taken[length], sequence, offset))
            taken[length] += times
            offset += length
        sequence += times
    table = np.array(sorted(rows), np.int64).reshape(-1, 4)
    return tuple(table.T)


def _placed(batches: Iterator[pa.RecordBatch], places) -> Iterator[pa.RecordBatch]:
    lengths, ranks, sequences, offsets = places.value
    keys = lengths * (1 << 48) + ranks
    for batch in batches:
        rank = batch.column("rank").to_numpy()
        at = np.searchsorted(keys, batch.column("length").to_numpy() * (1 << 48) + rank, "right") - 1
        names = batch.schema.names[:-1]
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:-1], pa.array(sequences[at] + rank - ranks[at]), pa.array(offsets[at])],
            [*names, "sequence_id", "offset"])


def packed_by_plan(docs: DataFrame, tokenizer: str, window: int, end_id: int,
                   plan: Callable[[np.ndarray, int], Plan]) -> DataFrame:
    """Documents cut into pieces, and the pieces dealt to sequences as ``plan`` says.

    ``plan`` gets the number of pieces of each length, which the window bounds whatever the
    corpus, and returns sequences that use them all up. Pieces of one length are as good as
    each other, so each finds its place by its rank among them.
    """
    cut = saved(pieces(docs, tokenizer, window, end_id).withColumn("place", F.monotonically_increasing_id()), "pieces")
    counts = np.zeros(window + 1, np.int64)
    for length, n in cut.groupBy("length").count().collect():
        counts[length] = n
    places = docs.sparkSession.sparkContext.broadcast(_places(plan(counts, window), window))
    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
    kind = docs.schema["doc_id"].dataType.simpleString()
    return ranked_in_length(cut).select(*columns, "rank").mapInArrow(
        partial(_placed, places=places),
        f"doc_id {kind}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")
