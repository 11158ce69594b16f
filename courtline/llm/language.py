"""Identify the language of documents from averaged embeddings of hashed subwords.

A text is the mean of the embeddings of its letter runs of two to four bytes, which are hashed into ``BUCKETS`` rows. A
linear softmax over that mean gives the probability of each language. Both are trained together, by stochastic gradient
descent, on a bounded sample per language. Texts that the model is less sure of than of nearly all texts it was
calibrated on are rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.llm.text_bytes import text_slices

BUCKETS, DIMENSIONS = 4096, 16
#: About so many documents of each language are learnt from.
SAMPLE_DOCUMENTS = 1000
#: Share of right predictions on the calibration texts that the rejection may cost.
REJECTED_SHARE = 0.001
UNKNOWN = "und"

_FOLD = np.full(256, 0x20, np.uint32)
_FOLD[97:123] = _FOLD[65:91] = np.arange(97, 123)
_FOLD[128:] = np.arange(128, 256)


def subword_shares(data: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
    """How large a share of each text's subwords falls into each bucket, for some hundred texts at a time."""
    for low in range(0, len(offsets) - 1, 512):
        ends = offsets[low : low + 513]
        folded = _FOLD[data[ends[0] : ends[-1]]]
        doc = np.repeat(np.arange(len(ends) - 1), np.diff(ends))
        counts = np.zeros((len(ends) - 1) * BUCKETS)
        gram = folded
        for size in (2, 3, 4):
            gram = gram[:-1] * np.uint32(0x01000193) ^ folded[size - 1 :] if len(folded) >= size else gram[:0]
            # A subword lies in one text and isn't all white space.
            inside = doc[: len(gram)] == doc[size - 1 :][: len(gram)]
            inside &= (folded[: len(gram)] != 0x20) | (folded[1 : len(gram) + 1] != 0x20)
            slot = (gram ^ gram >> np.uint32(15)) * np.uint32(0x85EBCA6B) >> np.uint32(20)
            counts += np.bincount((doc[: len(gram)] * BUCKETS + slot)[inside], minlength=len(counts))
        shares = counts.reshape(-1, BUCKETS)
        yield (shares / np.maximum(1, shares.sum(1, keepdims=True))).astype(np.float32)


@dataclass
class LanguageModel:
    languages: list[str]
    logits: np.ndarray
    bias: np.ndarray
    threshold: float

    def probabilities(self, shares: np.ndarray) -> np.ndarray:
        return _softmax(shares @ self.logits + self.bias)


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(1, keepdims=True))
    return x / x.sum(1, keepdims=True)


def fit(shares: np.ndarray, labels: np.ndarray, languages: list[str], epochs: int = 30, rate: float = 4.0, seed: int = 0) -> LanguageModel:
    """Train embeddings and softmax by gradient descent on small batches; every fifth text only calibrates."""
    random = np.random.default_rng(seed)
    calibrates = np.arange(len(labels)) % 5 == 4
    train = np.flatnonzero(~calibrates)
    spread = 1 / np.maximum(1e-6, np.sqrt((shares[train] ** 2).mean(0)))  # so that rare subwords learn as fast as frequent ones
    spread = np.minimum(spread, 1e3).astype(np.float32)
    embeddings = random.normal(0, 0.01, (BUCKETS, DIMENSIONS)).astype(np.float32)
    output = random.normal(0, 0.3, (DIMENSIONS, len(languages))).astype(np.float32)
    bias = np.zeros(len(languages), np.float32)
    weight = 1 / np.maximum(1, np.bincount(labels[train], minlength=len(languages)))
    weight = (weight * len(train) / len(languages)).astype(np.float32)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs) / BUCKETS**0.5
        random.shuffle(train)
        for i in range(0, len(train), 32):
            batch = train[i : i + 32]
            scaled = shares[batch] * spread
            hidden = scaled @ embeddings
            error = _softmax(hidden @ output + bias)
            error[np.arange(len(batch)), labels[batch]] -= 1
            error *= weight[labels[batch], None] / len(batch)
            embeddings, output = embeddings - step * scaled.T @ (error @ output.T), output - step * hidden.T @ error
            bias -= step * error.sum(0)
    model = LanguageModel(languages, (spread[:, None] * embeddings) @ output, bias, 0.0)
    if calibrates.any():
        found = model.probabilities(shares[calibrates])
        right = found[found.argmax(1) == labels[calibrates]].max(1, initial=0)
        if len(right):
            model.threshold = float(min(0.5, np.quantile(right, REJECTED_SHARE)))
    return model


def train_language_model(docs: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS) -> LanguageModel:
    """Learn from ``docs`` (text, lang): all its languages, and about ``sample_documents`` whole texts of each.

    Rows with a null text or lang aren't used.
    """
    docs = docs.select("text", "lang").where("text IS NOT NULL AND lang IS NOT NULL")
    sizes = docs.groupBy("lang").agg(F.count("*").alias("n"))
    uniform = F.shiftrightunsigned(F.xxhash64("text"), 11) / F.lit(float(1 << 53))
    # One row per language, all of which the model has to hold anyway; so no text is shuffled.
    sample = docs.join(F.broadcast(sizes), "lang").where(uniform * F.col("n") < sample_documents).select("lang", "text")

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_slices(batch):
                low = 0
                for shares in subword_shares(data, offsets):
                    packed = [x.astype(np.float16).tobytes() for x in shares]
                    yield pa.RecordBatch.from_arrays([rows.column("lang").slice(low, len(shares)), pa.array(packed, pa.binary())], ["lang", "shares"])
                    low += len(shares)

    found = sample.mapInArrow(features, "lang string, shares binary").toArrow().sort_by([("lang", "ascending"), ("shares", "ascending")])
    languages = sorted(set(found["lang"].to_pylist()))
    if not languages:
        return LanguageModel([UNKNOWN], np.zeros((BUCKETS, 1), np.float32), np.zeros(1, np.float32), 0.0)
    shares = np.frombuffer(b"".join(found["shares"].to_pylist()), np.float16).reshape(-1, BUCKETS).astype(np.float32)
    return fit(shares, np.searchsorted(languages, found["lang"].to_pylist()), languages)


def predict_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """All columns of ``docs`` with ``lang_pred``, its probability ``score``, and whether the prediction is ``accepted``.

    The whole text counts. A null text, or one without any letter, is ``und`` with score 0 and isn't accepted.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array(shared.value.languages, object)
        for batch in batches:
            for rows, data, offsets in text_slices(batch):
                chances = np.concatenate([shared.value.probabilities(shares) for shares in subword_shares(data, offsets)])
                best, letters = chances.argmax(1), rows.column("_letters").to_numpy(zero_copy_only=False)
                score = np.where(letters, chances.max(1), 0).astype(np.float64)
                columns = {name: rows.column(name) for name in rows.schema.names if name != "_letters"}
                columns |= {"lang_pred": pa.array(np.where(letters, names[best], UNKNOWN), pa.string()), "score": pa.array(score), "accepted": pa.array(letters & (score >= shared.value.threshold))}
                yield pa.RecordBatch.from_pydict(columns)

    kept = docs.drop("lang_pred", "score", "accepted")
    schema = kept.withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0), "accepted": F.lit(True)}).schema
    return kept.withColumn("_letters", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))).mapInArrow(predict, schema)
