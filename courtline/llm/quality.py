"""Score the quality of documents by regularised quadratic discriminant analysis of their statistics.

Each class of labelled documents gets a mean and a covariance, shrunk towards the covariance of all and towards its
diagonal. A document's score is the probability of the good class by the difference of its two log densities, which come from
Mahalanobis distances with the Cholesky factors that the model keeps.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.llm.text_bytes import range_hashes, text_slices

#: Shares of the pooled covariance and of its diagonal in each class's covariance.
POOLED_SHARE, DIAGONAL_SHARE = 0.1, 0.05

# Classes of bytes whose shares are statistics.
_KINDS = np.full(256, 8)
_KINDS[97:123], _KINDS[65:91], _KINDS[48:58], _KINDS[128:] = 0, 1, 2, 3
_KINDS[0x20], _KINDS[[0x0A, 0x0D]] = 4, 5
_KINDS[list(b".,;:'\"?-()")] = 6
_KINDS[list(b"!")] = 7
KINDS = 9
_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])

STATISTICS = (
    "log_words", "word_bytes", "capitals", "digits", "beyond_ascii", "line_breaks", "punctuation", "exclamations", "symbols",
    "distinct_words", "top_word", "sentence_words", "repeated_neighbours",
)


def statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of ``STATISTICS`` per text: shares as square roots and sizes as logarithms, which tames their tails."""
    n, lengths = len(offsets) - 1, np.diff(offsets)
    doc = np.repeat(np.arange(n), lengths)
    kinds = np.bincount(doc * KINDS + _KINDS[data], minlength=n * KINDS).reshape(n, KINDS)
    visible = ~_SPACE[data]
    opens, closes = visible.copy(), visible.copy()
    opens[1:] &= ~visible[:-1] | (doc[1:] != doc[:-1])
    closes[:-1] &= ~visible[1:] | (doc[1:] != doc[:-1])
    starts, stops = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    words, owner = range_hashes(data, starts, stops), doc[starts]
    count = np.bincount(owner, minlength=n)
    with np.errstate(over="ignore"):
        codes, _ = pd.factorize(words * np.uint64(2) + owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    first = np.empty(codes.max(initial=-1) + 1, np.int64)
    first[codes] = owner
    top = np.zeros(n, np.int64)
    np.maximum.at(top, first, np.bincount(codes, minlength=len(first)))
    sentences = np.bincount(doc[:-1][np.isin(data[:-1], list(b".!?")) & _SPACE[data[1:]] & (doc[1:] == doc[:-1])], minlength=n) + 1 if len(data) else np.ones(n)
    same = np.flatnonzero((words[1:] == words[:-1]) & (owner[1:] == owner[:-1])) if len(words) else np.zeros(0, np.int64)
    some, of_bytes = np.maximum(1, count), np.maximum(1, lengths)
    shares = [kinds[:, k] / of_bytes for k in (1, 2, 3, 5, 6, 7, 8)]
    shares += [np.bincount(first, minlength=n) / some, top / some]
    return np.column_stack([
        np.log1p(count), np.log1p((lengths - kinds[:, 4] - kinds[:, 5]) / some), *np.sqrt(shares),
        np.log1p(count / sentences), np.sqrt(np.bincount(owner[same], minlength=n) / some),
    ])


@dataclass
class QualityModel:
    """Per class (bad, good): log prior less half the log determinant, mean, and inverse Cholesky factor."""

    offsets: list[float]
    means: list[np.ndarray]
    factors: list[np.ndarray]

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of the good class."""
        bad, good = (c - 0.5 * (((x - m) @ f.T) ** 2).sum(1) for c, m, f in zip(self.offsets, self.means, self.factors, strict=True))
        return 1 / (1 + np.exp(np.clip(bad - good, -500, 500)))


def document_statistics(docs: DataFrame) -> DataFrame:
    """doc_id and the ``STATISTICS`` of each whole text; a null text counts as empty."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_slices(batch):
                x = statistics(data, offsets)
                values = pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1, dtype=np.int32) * x.shape[1]), pa.array(x.ravel()))
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), values], ["doc_id", "x"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(measure, "doc_id bigint, x array<double>")


def fit_quality_model(labelled: DataFrame) -> QualityModel:
    """Fit on all rows of ``labelled`` (x, label 0 or 1), of which only sums per class reach the driver.

    A class without rows gets the pooled mean and covariance and the weight of one row.
    """
    size = len(STATISTICS) + 1

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, size, size))
        for batch in batches:
            x = np.column_stack([np.ones(len(batch)), batch["x"].flatten().to_numpy().reshape(len(batch), -1)]) if len(batch) else np.zeros((0, size))
            label = batch["label"].to_numpy()
            for k in (0, 1):
                sums[k] += x[label == k].T @ x[label == k]
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(sums.size)), pa.array(sums.ravel())], ["place", "value"])

    rows = labelled.where("label IN (0, 1)").select("x", F.col("label").cast("int").alias("label"))
    found = rows.mapInArrow(moments, "place bigint, value double").groupBy("place").agg(F.sum("value").alias("value")).toArrow()
    sums = np.zeros(2 * size * size)
    sums[found["place"].to_numpy()] = found["value"].to_numpy()
    sums = sums.reshape(2, size, size)

    def spread(s: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        n = max(1.0, s[0, 0])
        mean = s[0, 1:] / n
        return n, mean, s[1:, 1:] / n - np.outer(mean, mean)

    _, all_mean, pooled = spread(sums.sum(0))
    pooled = pooled + 1e-6 * np.eye(len(pooled))
    model = QualityModel([], [], [])
    for s in sums:
        n, mean, own = spread(s) if s[0, 0] else (1.0, all_mean, pooled)
        covariance = (1 - POOLED_SHARE - DIAGONAL_SHARE) * own + POOLED_SHARE * pooled + DIAGONAL_SHARE * np.diag(np.diag(pooled))
        factor = np.linalg.cholesky(covariance)
        model.offsets.append(float(np.log(n) - np.log(np.diag(factor)).sum()))
        model.means.append(mean)
        model.factors.append(np.linalg.inv(factor))
    return model


def score_quality(measured: DataFrame, model: QualityModel) -> DataFrame:
    """doc_id and the score of each row of ``document_statistics``."""
    shared = measured.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                x = batch["x"].flatten().to_numpy().reshape(len(batch), -1)
                yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(shared.value.score(x))], ["doc_id", "score"])

    return measured.mapInArrow(score, "doc_id bigint, score double")
