"""Toxic spans and document scores from a linear-chain conditional random field.

Words of toxic documents that hardly occur in clean ones are the labelled toxic tokens
to learn from. The field has two tags, weights for each word and its
beginnings, and weights for adjacent tags. Forward-backward gives each word's probability
of being toxic; a document is as toxic as its two most toxic words together, since one
doubtful word also turns up in long clean texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.llm import textarrays as ta
from dockflow.llm.sampling import remainder, sampled_ids, with_texts
from dockflow.llm.texts import text_key

#: Most labelled documents that a model is fitted on.
SAMPLE = 4_000
BUCKETS = 1 << 18
#: Words are runs of letters; lower case is taken before.
_APART = ~(np.isin(np.arange(256), np.frombuffer(b"abcdefghijklmnopqrstuvwxyz'", np.uint8)) | (np.arange(256) >= 128))
#: Beginnings that count as features, in bytes.
_PARTS = (4, 5, 6, 7)
#: Words before and after a stretch that its chain also runs over. What lies further
#: away moves a probability by less than 1e-6.
STRETCH, LEAD = 256, 64


def _tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and row bounds of the words, and a feature number per word and kind."""
    starts, ends, firsts = ta.word_bounds(data, offsets, _APART)
    sums = ta.prefix_sums(ta.byte_codes(data))
    spans = [(starts, ends)]
    for size in _PARTS:
        spans.append((starts, np.minimum(starts + size, ends)))
    kinds = [ta.span_hashes(sums, a, b) + np.uint64(17 * k) for k, (a, b) in enumerate(spans)]
    return starts, ends, firsts, np.stack([(k % np.uint64(BUCKETS)).astype(np.int64) for k in kinds], axis=1)


def _chain(push: np.ndarray, links: np.ndarray) -> np.ndarray:
    """Forward log-odds of tag 1 before each step's own evidence, along axis 0."""
    out = np.zeros_like(push)
    stay, leave = links[1, 1] - links[0, 0], links[1, 0] - links[0, 0]
    enter = links[0, 1] - links[0, 0]
    for t in range(1, len(push)):
        odds = out[t - 1] + push[t - 1]
        out[t] = np.logaddexp(enter, odds + stay) - np.logaddexp(0, odds + leave)
    return out


class Field:
    """Weights of the features and of adjacent tags ``links[before, after]``."""

    def __init__(self, weights: np.ndarray, bias: float, links: np.ndarray):
        self.weights, self.bias, self.links, self.line = weights.astype(np.float32), bias, links, (1.0, 0.0)

    def marginals(self, features: np.ndarray, firsts: np.ndarray) -> np.ndarray:
        """Each word's probability of tag 1; the words of a row form one chain."""
        n = len(features)
        push = self.weights[features].sum(axis=1).astype(float) + self.bias
        if not n:
            return push
        # Between rows the chain passes words that leave it no choice.
        rows = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))
        spaced = np.full(n + 2 * LEAD + len(firsts) + STRETCH, -40.0)
        at = np.arange(n) + rows + LEAD
        spaced[at] = push
        count = -(-(int(at[-1]) + 1 - LEAD) // STRETCH)
        index = np.arange(STRETCH + 2 * LEAD)[:, None] + STRETCH * np.arange(count)[None, :]
        block = spaced[np.minimum(index, len(spaced) - 1)]
        odds = _chain(block, self.links) + block + _chain(block[::-1], self.links.T)[::-1]
        flat = odds[LEAD : LEAD + STRETCH].T.ravel()
        return 1 / (1 + np.exp(-np.clip(flat[at - LEAD], -40, 40)))

    def raw(self, chances: np.ndarray, firsts: np.ndarray) -> np.ndarray:
        """Summed log-odds of each row's two most toxic words; missing words have the least."""
        odds = np.append(np.log(np.maximum(chances, 1e-7)) - np.log1p(-np.minimum(chances, 1 - 1e-7)), -16.2)
        filled = np.diff(firsts) > 0
        first = np.maximum.reduceat(odds, firsts[:-1])
        # Take each row's first greatest word out, then look again.
        rows = np.repeat(np.arange(len(filled)), np.diff(firsts))
        tops = np.flatnonzero(odds[:-1] == first[rows])
        odds[tops[np.append(True, np.diff(rows[tops]) > 0)[: len(tops)]]] = -16.2
        return np.where(filled, first + np.maximum.reduceat(odds, firsts[:-1]), -32.4)

    def scores(self, chances: np.ndarray, firsts: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.raw(chances, firsts) * self.line[0] + self.line[1])))


def _tags(features: np.ndarray, firsts: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Token labels: words of toxic rows with a feature that belongs to toxic rows.

    A feature does if most words that have it stand in toxic rows, and if chance would not
    give any feature of the sample its share of toxic rows: its likelihood ratio must exceed
    the number of features.
    """
    rows = np.repeat(np.arange(len(toxic)), np.diff(firsts))
    seen, words = np.zeros((2, BUCKETS)), np.zeros((2, BUCKETS))
    for kind in range(features.shape[1]):
        words += [np.bincount(features[toxic[rows] == k, kind], minlength=BUCKETS) for k in (False, True)]
        pairs = np.unique(rows * BUCKETS + features[:, kind])
        np.add.at(seen, (toxic[pairs // BUCKETS].astype(int), pairs % BUCKETS), 1)
    both, share = seen.sum(axis=0), toxic.mean()
    part = seen[1] / np.maximum(1, both)
    ratio = (seen[1] * np.log(np.maximum(part, 1e-9) / share)
             + seen[0] * np.log(np.maximum(1 - part, 1e-9) / (1 - share)))
    ratio = np.where((words[1] > 0.8 * words.sum(axis=0)) & (ratio > np.log((both > 0).sum() + 1)), ratio, 0)[features].max(axis=1)
    # Words that only accompany a row's clearest ones, as in copies of one text, stay clean.
    best = np.zeros(len(toxic))
    np.maximum.at(best, rows, ratio)
    return toxic[rows] & (ratio > 0.3 * best[rows])


def _fitted(features: np.ndarray, firsts: np.ndarray, toxic: np.ndarray, steps: int) -> Field:
    """A field that makes the token labels of the given rows likely."""
    sizes = np.diff(firsts)
    tags = _tags(features, firsts, toxic)
    # The steps run over the toxic rows and as many clean ones.
    rows = toxic | (np.cumsum(~toxic) <= toxic.sum())
    words, firsts = np.repeat(rows, sizes), np.concatenate([[0], np.cumsum(sizes[rows])])
    features, tags = features[words], tags[words]
    n = len(tags)
    apart = np.zeros(n, bool)
    apart[firsts[1:-1][firsts[1:-1] < n]] = True
    inner = ~apart[1:]
    # Weights of adjacent tags follow from their counts; the others from gradient steps.
    pairs = np.bincount(2 * tags[:-1][inner] + tags[1:][inner], minlength=4).reshape(2, 2) + 1.0
    links = np.log(pairs / pairs.sum(axis=1, keepdims=True))
    links -= np.log(pairs.sum(axis=0) / pairs.sum())
    field = Field(np.zeros(BUCKETS), float(np.log((tags.sum() + 0.5) / (n - tags.sum() + 0.5))), links)
    squares = np.full(BUCKETS, 1e-6)
    for _ in range(steps):
        miss = tags - field.marginals(features, firsts)
        slope = np.zeros(BUCKETS)
        for kind in range(features.shape[1]):
            slope += np.bincount(features[:, kind], miss, BUCKETS)
        slope -= 0.01 * field.weights
        squares += slope ** 2
        field.weights += (0.5 * slope / np.sqrt(squares)).astype(np.float32)
    return field


def train(features: np.ndarray, firsts: np.ndarray, toxic: np.ndarray, steps: int = 30, folds: int = 3) -> Field:
    """Fit the field to all rows, and its scores to rows that a field of the others hasn't seen."""
    sizes = np.diff(firsts)
    raw = np.zeros(len(toxic))
    for fold in range(folds):
        own = np.arange(len(toxic)) % folds == fold
        parts = [(features[np.repeat(m, sizes)], np.concatenate([[0], np.cumsum(sizes[m])])) for m in (~own, own)]
        if own.any() and toxic[~own].any() and not toxic[~own].all():
            field = _fitted(*parts[0], toxic[~own], steps)
            raw[own] = field.raw(field.marginals(*parts[1]), parts[1][1])
    field = _fitted(features, firsts, toxic, steps)
    x, line = np.stack([raw / 10, np.ones(len(raw))], axis=1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ line, -35, 35)))
        line -= np.linalg.solve((x.T * (p * (1 - p))) @ x + 0.05 * np.eye(2), x.T @ (p - toxic) + 0.05 * line)
    field.line = line[0] / 10, line[1]
    return field


def fit(docs: DataFrame, labels: DataFrame, size: int = SAMPLE) -> Field | None:
    """A field from labels ``(doc_id, toxic)``; None unless both labels occur.

    At most ``size`` labelled documents are used, of which at most a quarter are toxic.
    """
    known = labels.select("doc_id", "toxic").dropDuplicates(["doc_id"])
    ids = sampled_ids(known.where("toxic = 1"), size // 4).union(
        sampled_ids(known.where("toxic = 0"), size - size // 4))
    rows = with_texts(docs, ids).select(F.lower("text").alias("text"), "toxic").orderBy(F.xxhash64("text")).toArrow()
    toxic = rows.column("toxic").to_numpy() == 1
    if toxic.all() or not toxic.any():
        return None
    parts, firsts = [], [np.zeros(1, np.int64)]
    for _, _, data, offsets in ta.text_blocks(rows.column("text")):
        _, _, first, features = _tokens(data, offsets)
        firsts.append(first[1:] + firsts[-1][-1])
        parts.append(features.astype(np.int32))
    return train(np.concatenate(parts), np.concatenate(firsts), toxic)


def _scored(batches: Iterator[pa.RecordBatch], field: Field | None, spans: bool) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, end, data, offsets in ta.text_blocks(batch.column("text"), 4 * ta.BLOCK_BYTES):
            columns = [batch.column(k).slice(first, end - first) for k in ("doc_id", "text_key")]
            scores, found = np.zeros(end - first), [[] for _ in range(end - first)]
            if field:
                starts, ends, firsts, features = _tokens(data, offsets)
                chances = field.marginals(features, firsts)
                scores = field.scores(chances, firsts)
                rows = np.repeat(np.arange(len(scores)), np.diff(firsts))
                worst = np.maximum.reduceat(np.append(chances, 0), firsts[:-1])[rows]
                offends = (chances > 0.5) | ((chances == worst) & (scores[rows] >= 0.5))
                for i in np.flatnonzero(offends) if spans else ():
                    row = int(rows[i])
                    found[row].append((int(starts[i] - offsets[row]), int(ends[i] - offsets[row])))
            cells = [[{"start": a, "end": b} for a, b in row] for row in found]
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(scores), pa.array(cells, kind)], ["doc_id", "text_key", "score", "spans"])


def toxic_spans(docs: DataFrame, field: Field | None, spans: bool = True) -> DataFrame:
    """``(doc_id, text_key, score, spans)`` for every row of ``docs``.

    ``spans`` has the byte offsets, in the lower-case UTF-8 text, of each word more
    likely toxic than not, and of the most toxic one in a text that scores 0.5 or more.
    Texts without words score lowest; without a field all
    scores are 0.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", text_key().alias("text_key"), F.lower("text").alias("text")).mapInArrow(
        partial(_scored, field=field, spans=spans),
        f"doc_id {kind}, text_key long, score double, spans array<struct<start: long, end: long>>")


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score and toxic spans of every document; a fifth of the labels is held out for tests."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    field = fit(docs, spark.read.parquet(f"{root}/labels.parquet").where(remainder("doc_id", 5) != 0))
    return toxic_spans(docs, field).select(
        "doc_id", (remainder("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans")
