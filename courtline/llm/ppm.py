"""Score documents with prediction by partial matching over bytes.

The model is a trie of byte contexts up to ``ORDER`` long with the counts of the byte after each, learnt from the
training documents. A byte is coded in the longest context that the trie knows; if that context never had it, the coder
escapes to the next shorter one, where the bytes just ruled out are excluded. Escapes follow method D: half a count
for each distinct byte. Beyond the shortest context, the bytes never seen share the rest alike.

No machine holds the whole trie. Documents are dealt into blocks, and each block lists its distinct strings of
``ORDER + 1`` bytes. Those strings are dealt by the three bytes before the last, so every branch of the trie deeper than
that is in one place, where the strings get their log probabilities and travel back to their blocks. What is left, the
counts of strings of three bytes, has at most 256**3 rows. Word counts for the baseline travel the same way. Strings and counts travel
packed in binary columns, a few rows for each pair of block and bucket.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.llm.text_bytes import mix, range_hashes, text_slices
from courtline.session import write_through

ORDER = 5
#: Documents in a block, and so the text that a task holds at once.
BLOCK_DOCUMENTS = 4096

STRINGS, WORDS = 0, 1
END_WORD = np.uint64(0)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])

REQUEST_SCHEMA = "block bigint, kind int, bucket int, keys binary, counts binary"
ANSWER_SCHEMA = "block bigint, kind int, bucket int, keys binary, answers binary, total bigint, distinct_keys bigint"


class _Units:
    """The byte strings and words of some texts; ``string_doc`` and ``word_doc`` say whose they are."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray) -> None:
        lengths = np.diff(offsets)
        docs = np.arange(len(lengths))
        owner = np.repeat(docs, lengths)
        place = np.arange(len(data)) + ORDER * (owner + 1)
        framed = np.zeros(len(data) + ORDER * (len(lengths) + 1), np.uint8)
        framed[place] = _LOWER[data]
        inside = np.zeros(len(framed) + 1, bool)
        inside[place] = ~_SPACE[data]
        # Zeros stand before each text and, once, for its end.
        ends = offsets[1:] + ORDER * (docs + 1)
        coded = np.concatenate([place, ends])
        strings = np.zeros(len(framed) - ORDER, np.uint64)
        for j in range(ORDER + 1):
            strings = (strings << np.uint64(8)) | framed[j : len(framed) - ORDER + j]
        self.strings, self.string_doc = strings[coded - ORDER], np.concatenate([owner, docs])
        edges = np.flatnonzero(np.diff(inside, prepend=False))
        starts, stops = edges[::2], edges[1::2]
        self.words = np.concatenate([range_hashes(framed, starts, stops), np.full(len(docs), END_WORD)])
        self.word_doc = np.concatenate([np.searchsorted(ends, starts), docs])


def _sum_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with the sums of their counts."""
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


def _find(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Values of the wanted keys, 0 where there is none. ``keys`` are in order."""
    if not len(keys):
        return np.zeros(len(wanted), values.dtype)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], 0)


class _Level:
    """Counts of all strings of one length: each is a context and the byte after it."""

    def __init__(self, strings: np.ndarray, counts: np.ndarray) -> None:
        self.strings, self.counts = strings, counts
        contexts = strings >> np.uint64(8)
        self.first = np.flatnonzero(np.r_[True, contexts[1:] != contexts[:-1]]) if len(strings) else np.zeros(0, np.int64)
        self.contexts = contexts[self.first]
        self.totals = self.by_context(counts)
        self.distinct = self.by_context(np.ones(len(strings), np.int64))

    def by_context(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, self.first) if len(self.first) else np.zeros(0, np.int64)

    def shorter(self, length: int) -> _Level:
        """The level of strings of ``length`` bytes."""
        return _Level(*_sum_by_key(self.strings & np.uint64((1 << 8 * length) - 1), self.counts))


def log_probabilities(wanted: np.ndarray, strings: np.ndarray, counts: np.ndarray, low_strings: np.ndarray, low_counts: np.ndarray) -> np.ndarray:
    """log10 of the probability of each wanted string's last byte after the others.

    ``strings`` with ``counts`` are all training strings that share their last context bytes with the wanted ones;
    ``low_strings`` with ``low_counts`` are all training strings of three bytes. Both are in order.
    """
    top, low = _Level(strings, counts), _Level(low_strings, low_counts)
    levels = [low.shorter(1), low.shorter(2), low] + [top.shorter(n) for n in range(4, ORDER + 1)] + [top]
    scores, waiting = np.zeros(len(wanted)), np.arange(len(wanted))
    for order in range(ORDER, -1, -1):
        level = levels[order]
        own = wanted[waiting] & np.uint64((1 << 8 * (order + 1)) - 1)
        total = _find(level.contexts, level.totals, own >> np.uint64(8))
        distinct = _find(level.contexts, level.distinct, own >> np.uint64(8))
        if order < ORDER:
            # What the longer context had is ruled out here.
            longer = levels[order + 1]
            ruled = longer.by_context(_find(level.strings, level.counts, longer.strings & np.uint64((1 << 8 * (order + 1)) - 1)))
            context = (wanted[waiting] & np.uint64((1 << 8 * (order + 2)) - 1)) >> np.uint64(8)
            total = total - _find(longer.contexts, ruled, context)
            distinct = distinct - _find(longer.contexts, longer.distinct, context)
        count = _find(level.strings, level.counts, own)
        seen, known = count > 0, total > 0
        scores[waiting[seen]] += np.log10((count[seen] - 0.5) / total[seen])
        escaped = known & ~seen
        scores[waiting[escaped]] += np.log10(distinct[escaped] / (2 * total[escaped]))
        waiting = waiting[~seen]
    scores[waiting] -= math.log10(max(1, 256 - len(levels[0].strings)))
    return scores


def score_documents(docs: DataFrame, held_out: str, block_documents: int = BLOCK_DOCUMENTS) -> DataFrame:
    """Score each whole text of ``docs`` (doc_id, text; other columns are ignored) after learning from some of them.

    ``held_out`` is a SQL condition; documents for which it isn't true are the training set. Texts are read in lower
    case (A to Z only); a null text counts as empty and still has an end to predict. Returns per document:

    - ``n_tokens``: its words (runs without white space) and one end,
    - ``n_known``: those that the training documents have, ``train_tokens``: all tokens there,
    - ``base_score``: log10 probability under add-one smoothed word counts,
    - ``score``: log10 probability under the byte model.
    """
    blocks = max(1, -(-docs.count() // block_documents))
    docs = docs.select(
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).alias("block"),
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.coalesce(F.expr(held_out), F.lit(False)).alias("held_out"),
        "text",
    )

    def request(table: pa.Table) -> pa.Table:
        rows = []
        parts: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {STRINGS: [], WORDS: []}
        for part, data, offsets in _slices(table):
            units = _Units(data, offsets)
            trains = ~part.column("held_out").to_numpy(zero_copy_only=False)
            for kind, keys, owner in ((STRINGS, units.strings, units.string_doc), (WORDS, units.words, units.word_doc)):
                codes, distinct = pd.factorize(keys)
                parts[kind].append((distinct, np.bincount(codes, trains[owner], len(distinct)).astype(np.int64)))
        for kind, found in parts.items():
            keys, counts = _sum_by_key(*(np.concatenate(x) for x in zip(*found, strict=True)))
            dealt_by = (keys >> np.uint64(8)) & np.uint64(0xFFFFFF) if kind == STRINGS else keys
            buckets = (mix(dealt_by) % np.uint64(blocks)).astype(np.int64)
            order = np.argsort(buckets, kind="stable")
            edges = np.searchsorted(buckets[order], np.arange(blocks + 1))
            rows += [
                (table["block"][0].as_py(), kind, b, keys[order[a:z]].tobytes(), counts[order[a:z]].tobytes())
                for b, (a, z) in enumerate(zip(edges[:-1], edges[1:], strict=True))
                if a < z
            ]
        return _table(rows, REQUEST_ROW)

    def short_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys, counts in zip(batch["keys"], batch["counts"], strict=True):
                found, n = _sum_by_key(np.frombuffer(keys.as_buffer(), np.uint64) & np.uint64(0xFFFFFF), np.frombuffer(counts.as_buffer(), np.int64))
                yield pa.RecordBatch.from_arrays([pa.array(found[n > 0].astype(np.int64)), pa.array(n[n > 0])], ["string", "n"])

    requests = write_through(docs.groupBy("block").applyInArrow(request, REQUEST_SCHEMA), "trie-requests")
    low = requests.where(F.col("kind") == STRINGS).select("keys", "counts").mapInArrow(short_strings, "string bigint, n bigint")
    low = low.groupBy("string").agg(F.sum("n").alias("n")).toArrow().sort_by("string")
    short = docs.sparkSession.sparkContext.broadcast((low["string"].to_numpy().astype(np.uint64), low["n"].to_numpy()))

    def answer(table: pa.Table) -> pa.Table:
        keys = [np.frombuffer(x.as_buffer(), np.uint64) for x in table["keys"]]
        distinct, counts = _sum_by_key(np.concatenate(keys), np.concatenate([np.frombuffer(x.as_buffer(), np.int64) for x in table["counts"]]))
        kind, bucket, trained = table["kind"][0].as_py(), table["bucket"][0].as_py(), counts > 0
        answers = counts.astype(np.float64)
        if kind == STRINGS:
            answers = log_probabilities(distinct, distinct[trained], counts[trained], *short.value)
        rows = [
            (block, kind, bucket, own.tobytes(), answers[np.searchsorted(distinct, own)].tobytes(), 0, 0)
            for block, own in zip(table["block"].to_pylist(), keys, strict=True)
        ]
        rows[0] = (*rows[0][:5], int(counts.sum()), int(trained.sum()))
        return _table(rows, ANSWER_ROW)

    answers = write_through(requests.groupBy("kind", "bucket").applyInArrow(answer, ANSWER_SCHEMA), "trie-answers")
    totals = answers.where(F.col("kind") == WORDS).agg(F.sum("total"), F.sum("distinct_keys")).first()
    train_tokens, vocabulary = (x or 0 for x in totals)

    def score(table: pa.Table, replies: pa.Table) -> pa.Table:
        known = {}
        for kind in (STRINGS, WORDS):
            of = replies.filter(pc.equal(replies["kind"], kind))
            keys = np.concatenate([np.frombuffer(x.as_buffer(), np.uint64) for x in of["keys"]])
            order = np.argsort(keys)
            known[kind] = keys[order], np.concatenate([np.frombuffer(x.as_buffer()) for x in of["answers"]])[order]
        out = []
        for part, data, offsets in _slices(table):
            units, n = _Units(data, offsets), part.num_rows
            codes, distinct = pd.factorize(units.strings)
            scores = np.bincount(units.string_doc, _find(*known[STRINGS], distinct)[codes], n)
            codes, distinct = pd.factorize(units.words)
            counts = _find(*known[WORDS], distinct)[codes]
            tokens = np.bincount(units.word_doc, minlength=n)
            base = np.bincount(units.word_doc, np.log10(counts + 1), n) - tokens * math.log10(train_tokens + vocabulary + 1)
            seen = np.bincount(units.word_doc, counts > 0, n).astype(np.int64)
            out.append(pa.table([part["doc_id"], part["held_out"], tokens, seen, np.full(n, train_tokens), base, scores], names=SCORE_COLUMNS))
        return pa.concat_tables(out)

    return docs.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        score, "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"
    )


SCORE_COLUMNS = ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
_PACKED = [("block", pa.int64()), ("kind", pa.int32()), ("bucket", pa.int32()), ("keys", pa.binary())]
REQUEST_ROW = pa.schema([*_PACKED, ("counts", pa.binary())])
ANSWER_ROW = pa.schema([*_PACKED, ("answers", pa.binary()), ("total", pa.int64()), ("distinct_keys", pa.int64())])


def _slices(table: pa.Table) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    for batch in table.to_batches():
        yield from text_slices(batch)


def _table(rows: list[tuple], schema: pa.Schema) -> pa.Table:
    return pa.Table.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), schema.types, strict=True)], schema=schema)
