"""Text quality learnt from trusted good texts and unlabelled ones.

Known bad texts are rare and soon out of date, so the classifier gets none.  It learns from
positives, from a sample of unlabelled text, and from an estimate of the share
of positives hidden in that text.  The risk of the negative class is the risk
on the unlabelled text less what its hidden positives contribute; where that
estimate would fall below zero, the model is overfitting and steps back.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caudal.llm.text_hashes import text_slices, word_hashes
from caudal.llm.workspace import drawn

BUCKETS = 512
"""Buckets of hashed byte pairs."""

FEATURES = BUCKETS + 5

SAMPLE_ROWS = 8000
"""About how many positives, and how many unlabelled texts, the classifier is fitted on."""


def text_features(column: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """Runs of rows as (first row, features): byte pairs, repetition of words, word length, text length."""
    for row, data, offsets in text_slices(column):
        count = len(offsets) - 1
        sizes = np.diff(offsets)
        owner = np.repeat(np.arange(count, dtype=np.int64) * BUCKETS, sizes)
        out = np.zeros((count, FEATURES), dtype=np.float32)
        if len(data):
            after = np.append(data[1:], np.uint8(10)).astype(np.int64)
            after[offsets[1:][sizes > 0] - 1] = 10
            pair = (data.astype(np.int64) * 131 + after * 31) % BUCKETS
            pairs = np.bincount(owner + pair, minlength=count * BUCKETS).reshape(count, BUCKETS)
            out[:, :BUCKETS] = np.sqrt(pairs / np.maximum(sizes, 1)[:, None])
        hashes, ends = word_hashes(data, offsets)
        words = np.diff(ends, prepend=0)
        whose = np.repeat(np.arange(count), words)
        some = np.maximum(words, 1)
        for place, step in enumerate((1, 2)):
            same = (hashes[step:] == hashes[:-step]) & (whose[step:] == whose[:-step]) if len(hashes) > step else np.zeros(0, bool)
            out[:, BUCKETS + place] = np.bincount(whose[step:][same], minlength=count) / some
        order = np.lexsort((hashes, whose))
        new = np.append(True, (np.diff(hashes[order]) != 0) | (np.diff(whose[order]) != 0))[:len(order)]
        out[:, BUCKETS + 2] = np.bincount(whose[order][new], minlength=count) / some
        out[:, BUCKETS + 3] = np.log1p(sizes / some)
        out[:, BUCKETS + 4] = np.log1p(words) / 10
        yield row, out


def _featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, features in text_features(batch.column(1)):
            blobs = pa.array([f.tobytes() for f in features], type=pa.binary())
            yield pa.record_batch([batch.column(0).slice(row, len(features)), blobs], names=["positive", "features"])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass
class QualityModel:
    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    prior: float

    def scores(self, features: np.ndarray) -> np.ndarray:
        x = np.clip((features - self.centre) / self.scale, -8, 8)
        return _sigmoid(x @ self.weights[:-1] + self.weights[-1])


def _descend(good: np.ndarray, mixed: np.ndarray, prior: float, steps: int = 400, decay: float = 1e-3) -> np.ndarray:
    """Weights of the least non-negative risk under logistic loss; Adam over the whole sample."""
    weights = np.zeros(good.shape[1] + 1)
    first, second = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        at_good, at_mixed = good @ weights[:-1] + weights[-1], mixed @ weights[:-1] + weights[-1]
        negative_risk = np.logaddexp(0, at_mixed).mean() - prior * np.logaddexp(0, at_good).mean()
        pull_good = -prior * (1 - _sigmoid(at_good)) / len(good)
        push_good, push_mixed = -prior * _sigmoid(at_good) / len(good), _sigmoid(at_mixed) / len(mixed)
        if negative_risk < 0:
            pull_good, push_good, push_mixed = 0 * pull_good, -push_good, -push_mixed
        by_good = pull_good + push_good
        slope = np.append(by_good @ good + push_mixed @ mixed, by_good.sum() + push_mixed.sum())
        slope[:-1] += decay * weights[:-1]
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope**2
        weights -= 0.02 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return weights


def estimated_prior(good: np.ndarray, mixed: np.ndarray) -> float:
    """Share of positives in the unlabelled sample, from scores that tell the two samples apart.

    Where the negatives have no mass, the unlabelled sample is thinner than the
    positives by just that share; so the least ratio over the upper tails bounds it.
    """
    tails = [np.quantile(good, q) for q in np.linspace(0.05, 0.7, 27)]
    ratios = [(mixed >= t).mean() / max((good >= t).mean(), 1e-9) for t in tails]
    return float(np.clip(min(ratios), 0.05, 0.98))


def fit_quality(positives: DataFrame, unlabelled: DataFrame, text: str = "text", order: str = "doc_id") -> QualityModel:
    """Fit on about ``SAMPLE_ROWS`` rows of either table, drawn by a hash of ``order``.

    Without any row on either side every text scores the same.  A table with
    rows whose sample is empty is an error.
    """
    samples = []
    for rows in (positives, unlabelled):
        count = rows.count()
        found = rows.where(drawn(order, count, SAMPLE_ROWS)).select(F.lit(True).alias("positive"), F.col(text).alias("text")).mapInArrow(
            _featured, "positive boolean, features binary"
        )
        blob = b"".join(bytes(r.features) for r in found.select("features").toLocalIterator())
        samples.append(np.frombuffer(blob, dtype=np.float32).reshape(-1, FEATURES).astype(np.float64))
        if count and not len(samples[-1]):
            raise ValueError(f"No row was drawn from a table of {count} rows")
    good, mixed = samples
    if not len(good) or not len(mixed):
        return QualityModel(np.zeros(FEATURES), np.ones(FEATURES), np.zeros(FEATURES + 1), 0.5)
    centre, scale = good.mean(axis=0), good.std(axis=0) + 1e-3
    good, mixed = (np.clip((x - centre) / scale, -8, 8) for x in (good, mixed))
    # One half tells the samples apart and the other is measured, so that what is learnt by heart doesn't count.
    rough = _descend(good[::2], mixed[::2], 0.5, decay=1e-2)
    prior = estimated_prior(good[1::2] @ rough[:-1], mixed[1::2] @ rough[:-1])
    return QualityModel(centre, scale, _descend(good, mixed, prior), prior)


def _scored(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, features in text_features(batch.column(0)):
                kept = [c.slice(row, len(features)) for c in batch.columns[1:]]
                yield pa.record_batch([*kept, pa.array(model.value.scores(features))], names=[*batch.schema.names[1:], "score"])

    return run


def score_quality(docs: DataFrame, model: QualityModel, keep: list[Column], text: str = "text") -> DataFrame:
    """The columns ``keep`` of each row with ``score``, 0 to 1, higher for texts like the positives.

    A null text scores as an empty one.  Repeated rows score alike.
    """
    rows = docs.select(F.col(text).alias("_text"), *keep)
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[1:])
    return rows.mapInArrow(_scored(docs.sparkSession.sparkContext.broadcast(model)), f"{kept}, score double")
