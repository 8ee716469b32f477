"""A quality score learned from trusted good documents and unlabelled ones.

The model minimises the non-negative unbiased risk of positive-unlabelled learning: the
loss of unlabelled text counted as bad, less the share of it that the class prior says
is good, and never below zero. Features are shares of adjacent character kinds, so that
layout, symbols, case and repetition count, and the words themselves do not.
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

#: Most trusted, and most unlabelled, documents that a model is fitted on.
SAMPLE = 10_000
#: Kinds of ASCII characters besides letters and digits; what is in none is kind 4.
_SIGNS = (" ", "\n", ".,;:?", "!", "|", "#$%&*@", "'\"()-")
_KIND = np.full(256, 4)
_KIND[ord("a") : ord("z") + 1] = 0
_KIND[ord("A") : ord("Z") + 1] = 1
_KIND[ord("0") : ord("9") + 1] = 2
_KIND[128:] = 3
for _i, _signs in enumerate(_SIGNS):
    _KIND[[ord(c) for c in _signs]] = 5 + _i
KINDS = 5 + len(_SIGNS)
FEATURES = KINDS * KINDS + 4


def features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of features per text; an empty text has zeros and the constant."""
    n = len(offsets) - 1
    out = np.zeros((n, FEATURES), np.float32)
    out[:, -1] = 1
    sizes = np.diff(offsets)
    rows = np.repeat(np.arange(n), sizes)
    kinds = _KIND[data]
    codes = rows[:-1] * (KINDS * KINDS) + kinds[:-1] * KINDS + kinds[1:]
    codes = codes[rows[:-1] == rows[1:]]
    shares = np.bincount(codes, minlength=n * KINDS * KINDS).reshape(n, -1)
    out[:, : KINDS * KINDS] = np.sqrt(shares / np.maximum(1, sizes - 1)[:, None])
    starts, ends, firsts = ta.word_bounds(data, offsets)
    words = np.diff(firsts)
    hashes = ta.span_hashes(ta.prefix_sums(ta.byte_codes(data)), starts, ends)
    owners = np.repeat(np.arange(n), words)
    order = np.lexsort((hashes, owners))
    new = np.ones(len(order), bool)
    new[1:] = (hashes[order][1:] != hashes[order][:-1]) | (owners[1:] != owners[:-1])
    different = np.bincount(owners[new], minlength=n)
    out[:, -4] = np.log1p(words) / 5
    out[:, -3] = different / np.maximum(1, words)
    out[:, -2] = (ends - starts).sum() and np.bincount(owners, ends - starts, n) / np.maximum(1, words) / 10
    return out


class Model:
    """Weights of a linear score, and its calibration to a probability."""

    def __init__(self, trusted: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 400):
        self.mean = unlabelled.mean(axis=0)
        self.scale = unlabelled.std(axis=0) + 0.02
        self.mean[-1], self.scale[-1] = 0, 1
        good, rest = self._scaled(trusted), self._scaled(unlabelled)
        weights, first, second = np.zeros(FEATURES), np.zeros(FEATURES), np.zeros(FEATURES)
        for step in range(1, steps + 1):
            up, down = _sigmoid(good @ weights), _sigmoid(rest @ weights)
            # Mean gradients of log(1 + exp(g)), the loss of a text counted as bad.
            bad_good, bad_rest = good.T @ up / len(good), rest.T @ down / len(rest)
            risk = np.mean(np.logaddexp(0, rest @ weights)) - prior * np.mean(np.logaddexp(0, good @ weights))
            slope = bad_rest - prior * bad_good
            # Below zero the estimate overfits, and its own gradient is undone.
            slope = prior * good.T @ (up - 1) / len(good) + slope if risk >= 0 else -slope
            slope += 1e-3 * weights
            first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope ** 2
            weights -= 0.03 * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
        self.weights, self.line = weights, (1.0, 0.0)

    def _scaled(self, rows: np.ndarray) -> np.ndarray:
        return np.clip((rows - self.mean) / self.scale, -8, 8)

    def calibrate(self, rows: np.ndarray, good: np.ndarray) -> None:
        """Fit the line from raw scores to log-odds on labelled rows."""
        raw = self._scaled(rows) @ self.weights
        center, spread = raw.mean(), raw.std() + 1e-9
        x, line = np.stack([(raw - center) / spread, np.ones(len(raw))], axis=1), np.zeros(2)
        for _ in range(50):
            p = _sigmoid(x @ line)
            line -= np.linalg.solve((x.T * (p * (1 - p))) @ x + 0.1 * np.eye(2), x.T @ (p - good) + 0.1 * line)
        self.line = line[0] / spread, line[1] - line[0] * center / spread

    def scores(self, rows: np.ndarray) -> np.ndarray:
        return _sigmoid(self._scaled(rows) @ self.weights * self.line[0] + self.line[1])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, end, data, offsets in ta.text_blocks(batch.column("text")):
            rows = features(data, offsets)
            yield pa.RecordBatch.from_arrays(
                [batch.column("quality").slice(first, end - first),
                 pa.array([r.tobytes() for r in rows], pa.binary())], ["quality", "features"])


def fit(docs: DataFrame, labels: DataFrame, size: int = SAMPLE) -> Model | None:
    """A model from labels ``(doc_id, quality)`` and texts ``docs``; None without labels 1.

    At most ``size`` labelled and ``size`` other documents are used. Labels 1 are the
    trusted documents; the class prior is their share among the labels, which also
    calibrate the final score.
    """
    known = sampled_ids(labels.where("quality IN (0, 1)").select("doc_id", "quality").dropDuplicates(["doc_id"]), size)
    others = sampled_ids(docs.select("doc_id"), size).withColumn("quality", F.lit(-1))
    sample = with_texts(docs, known.unionByName(others)).select("text", F.col("quality").cast("int").alias("quality"))
    table = sample.mapInArrow(_features, "quality int, features binary").toArrow()
    kind = table.column("quality").to_numpy()
    rows = np.frombuffer(b"".join(table.column("features").to_pylist()), np.float32).reshape(-1, FEATURES)
    if not (kind == 1).any():
        return None
    labelled = kind >= 0
    prior = min(0.98, float((kind[labelled] == 1).mean()))
    model = Model(rows[kind == 1], rows[kind < 0], prior)
    model.calibrate(rows[labelled], kind[labelled] == 1)
    return model


def _scored(batches: Iterator[pa.RecordBatch], model: Model | None) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, end, data, offsets in ta.text_blocks(batch.column("text")):
            scores = model.scores(features(data, offsets)) if model else np.full(end - first, 0.5)
            columns = [c.slice(first, end - first) for c in batch.columns]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(scores.astype(float))], [*batch.schema.names, "score"])


def scored(docs: DataFrame, model: Model | None) -> DataFrame:
    """``(doc_id, text_key, score)`` for every row; the score is 0.5 without a model."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", text_key().alias("text_key"), "text").mapInArrow(
        partial(_scored, model=model), f"doc_id {kind}, text_key long, text string, score double").drop("text")


def good_documents(docs: DataFrame, model: Model | None, least: float = 0.7) -> DataFrame:
    """``docs`` whose quality score is at least ``least``; without a model all stay."""
    if model is None:
        return docs

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate(
            [np.zeros(0)] + [model.scores(features(data, cuts)) for _, _, data, cuts in ta.text_blocks(texts)]))

    return docs.where(score("text") >= least)


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document; a quarter of the labels is held out for tests."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    model = fit(docs, spark.read.parquet(f"{root}/labels.parquet").where(remainder("doc_id", 4) != 2))
    return scored(docs, model).select(
        "doc_id", (remainder("doc_id", 4) == 2).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
