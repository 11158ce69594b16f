"""Tokenise documents and keep their ids in a compact, seekable table.

A token table has one row per batch of documents. Ids are packed into 64-bit
words: the top four bits of a word select how many ids it holds and how wide
they are (``WIDTHS``). An id too wide for any layout is an escape: its word holds
an index into the row's list of full-width ids. Ids are packed in blocks of
``BLOCK``; the row keeps the first word of every block, so any range of ids can
be decoded without the rest, and all words of a range are decoded together.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm.text_bytes import SMALL_SLICE_BYTES, mix, range_hashes, text_slices
from courtline.session import scratch_path

BLOCK = 256
#: Bytes of the longest chunk of text whose ids are remembered.
LONGEST_KNOWN = 256
# Ids per word and bits per id, by selector. The last selector marks an escape.
WIDTHS = np.array([(60, 1), (30, 2), (20, 3), (15, 4), (12, 5), (10, 6), (8, 7), (7, 8), (6, 10), (5, 12), (4, 15), (3, 20), (2, 30), (1, 60)])
ESCAPE = len(WIDTHS)

TOKEN_SCHEMA = (
    "part int, local_start bigint, n_tokens bigint, doc_ids array<bigint>, doc_tokens array<bigint>, "
    "words binary, block_words binary, escapes binary"
)
_LONGS = pa.list_(pa.int64())
TOKEN_ROW = pa.schema([
    ("part", pa.int32()), ("local_start", pa.int64()), ("n_tokens", pa.int64()), ("doc_ids", _LONGS), ("doc_tokens", _LONGS),
    ("words", pa.binary()), ("block_words", pa.binary()), ("escapes", pa.binary()),
])


def pack_ids(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pack non-negative ids; returns (words, first word of each block, escaped ids).

    Each word takes as many ids as fit, which one pass finds for all blocks side by side.
    """
    ids = np.asarray(ids, np.uint64)
    n = len(ids)
    blocks = -(-n // BLOCK)
    padded = np.zeros(blocks * BLOCK + 60, np.uint64)
    padded[:n] = ids
    # widest[i]: the narrowest layout class that holds id i; the running maximum over k ids says whether k fit.
    widest = _layouts(padded)
    selector = np.full(len(padded), ESCAPE, np.uint8)
    span, reach = widest, 1
    for s in range(len(WIDTHS) - 1, -1, -1):
        count = WIDTHS[s, 0]
        while reach < count:
            step = min(reach, count - reach)
            grown = span.copy()
            np.maximum(span[:-step], span[step:], out=grown[:-step])
            span, reach = grown, reach + step
        selector[span <= s] = s
    at = np.arange(blocks) * BLOCK
    ends = np.minimum(at + BLOCK, n)
    takes = np.append(WIDTHS[:, 0], 1)
    live, rounds = np.arange(blocks), []
    while len(live):
        here = at[live]
        rounds.append((live, here))
        at[live] = here + takes[selector[here]]
        live = live[at[live] < ends[live]]
    if not rounds:
        return np.zeros(0, np.uint64), np.zeros(0, np.int32), np.zeros(0, np.uint64)
    block = np.concatenate([r[0] for r in rounds])
    start = np.sort(np.concatenate([r[1] for r in rounds]))
    chosen = selector[start]
    words = chosen.astype(np.uint64) << np.uint64(60)
    for s, (count, width) in enumerate(WIDTHS):
        of = np.flatnonzero(chosen == s)
        ends_of = np.minimum(start[of] // BLOCK * BLOCK + BLOCK, n)
        for j in range(count if len(of) else 0):
            inside = start[of] + j < ends_of
            words[of[inside]] |= padded[start[of[inside]] + j] << np.uint64(j * width)
    wide = np.flatnonzero(chosen == ESCAPE)
    words[wide] |= np.arange(len(wide), dtype=np.uint64)
    first = np.concatenate([[0], np.cumsum(np.bincount(block, minlength=blocks))[:-1]]).astype(np.int32)
    return words, first, padded[start[wide]]


def _layouts(ids: np.ndarray) -> np.ndarray:
    """The narrowest layout that holds each id, or ``ESCAPE``."""
    of_bits = np.searchsorted(WIDTHS[:, 1], np.arange(66)).astype(np.uint8)
    return of_bits[np.frexp(ids.astype(np.float64))[1]]


def unpack_ids(words: np.ndarray, first: np.ndarray, escapes: np.ndarray, n: int, start: int = 0, end: int | None = None) -> np.ndarray:
    """Ids ``start`` to ``end`` of the ``n`` ids that were packed; reads only the blocks that hold them."""
    end = n if end is None else min(end, n)
    if start >= end:
        return np.zeros(0, np.uint64)
    low, high = start // BLOCK, -(-end // BLOCK)
    bounds = np.append(first, len(words))[low : high + 1]
    words = words[bounds[0] : bounds[-1]]
    selector = (words >> np.uint64(60)).astype(np.int64)
    counts = np.append(WIDTHS[:, 0], 1)[selector]
    # The last word of a block may have room for more ids than the block has left.
    reach = np.concatenate([[0], np.cumsum(counts)])
    lasts = bounds[1:] - bounds[0] - 1
    sizes = np.minimum(BLOCK, n - np.arange(low, high) * BLOCK)
    counts[lasts] -= reach[lasts + 1] - reach[bounds[:-1] - bounds[0]] - sizes
    places = np.concatenate([[0], np.cumsum(counts)])[:-1]
    out = np.empty(int(sizes.sum()), np.uint64)
    for s, (count, width) in enumerate(WIDTHS):
        of = np.flatnonzero(selector == s)
        mask = np.uint64((1 << int(width)) - 1)
        for j in range(count if len(of) else 0):
            if j and s < ESCAPE:
                of = of[counts[of] > j]
            out[places[of] + j] = (words[of] >> np.uint64(j * width)) & mask
    of = np.flatnonzero(selector == ESCAPE)
    out[places[of]] = escapes[(words[of] & np.uint64((1 << 60) - 1)).astype(np.int64)]
    return out[start - low * BLOCK : end - low * BLOCK]


_WHITE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
# Bytes that surely begin no white space: ASCII but white space, and leads of characters but those of Unicode spaces.
_VISIBLE = ~_WHITE & ~np.isin(np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3]) & ~((np.arange(256) >= 0x80) & (np.arange(256) < 0xC0))
_ASCII_VISIBLE = _VISIBLE & (np.arange(256) > 0x20) & (np.arange(256) < 0x7F)
_LETTER = np.isin(np.arange(256), list(range(65, 91)) + list(range(97, 123)))
_STOP = np.isin(np.arange(256), list(b",.;:!?|"))


def chunk_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where to cut texts so that a byte-pair tokenizer encodes the pieces alone as it does in place.

    That is so before the last white space ahead of a visible character, on both sides of white space other than
    spaces, and between a letter and the punctuation after it.
    """
    if not len(data):
        return np.zeros(0, np.int64)
    left, right = data[:-1], data[1:]
    line = _WHITE & (np.arange(256) != 0x20)
    cut = np.zeros(len(data) + 1, bool)
    cut[:-2] = _WHITE[left] & _VISIBLE[right]
    cut[offsets[1:] - 1] = False  # there the visible character is another text's
    cut[1:-1] |= (line[left] & _VISIBLE[right]) | (_ASCII_VISIBLE[left] & line[right]) | (_LETTER[left] & _STOP[right])
    cut[offsets] = True
    return np.flatnonzero(cut[:-1])


class ChunkEncoder:
    """Encodes texts as the tokenizer file would, but each distinct chunk of text only once.

    The memory of chunks, by 64-bit hash, is emptied when it holds ``capacity`` of them, or 16 times as many ids; that
    costs time, never results. It is kept in sorted arrays, which take a fraction of what a dictionary does in each of an
    executor's workers.
    """

    def __init__(self, path: str, capacity: int = 1 << 20) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self.capacity, self.long_chunks = capacity, 1
        self._forget()

    def _forget(self) -> None:
        self.hashes, self.begins, self.counts = np.zeros(0, np.uint64), np.zeros(0, np.int32), np.zeros(0, np.int32)
        self.pool = np.zeros(0, np.uint32)

    def _known(self, hashes: np.ndarray) -> np.ndarray:
        """Whether each hash is one of those remembered."""
        places = np.searchsorted(self.hashes, hashes)
        known = places < len(self.hashes)
        known[known] = self.hashes[places[known]] == hashes[known]
        return known

    def _remember(self, hashes: np.ndarray, chunks: list[str]) -> None:
        """Encode new chunks and keep their ids."""
        pool, counts = array("I"), []
        for i in range(0, len(chunks), 4096):
            for encoding in self.tokenizer.encode_batch_fast(chunks[i : i + 4096], add_special_tokens=False):
                found = encoding.ids
                pool.extend(found)
                counts.append(len(found))
        begins = len(self.pool) + np.cumsum(counts) - counts
        order = np.argsort(hashes)
        places = np.searchsorted(self.hashes, hashes[order])
        self.hashes = np.insert(self.hashes, places, hashes[order])
        self.begins = np.insert(self.begins, places, begins[order])
        self.counts = np.insert(self.counts, places, np.array(counts)[order])
        self.pool = np.concatenate([self.pool, np.array(pool, np.uint32)])

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts that lie in ``data`` at ``offsets``, and the number of ids of each text."""
        starts = chunk_starts(data, offsets)
        ends = np.append(starts[1:], len(data)).astype(np.int64)
        hashes = range_hashes(data, starts, ends)
        # The hash may repeat for unequal long chunks, so each of them counts as one never seen before.
        long = np.flatnonzero(ends - starts > LONGEST_KNOWN)
        hashes[long] = mix(np.arange(self.long_chunks, self.long_chunks + len(long), dtype=np.uint64))
        self.long_chunks += len(long)
        which, distinct = pd.factorize(hashes)
        if max(len(self.hashes), len(self.pool) // 16) > self.capacity:
            self._forget()
        fresh = np.flatnonzero(~self._known(distinct))
        if len(fresh):
            first = np.empty(len(distinct), np.int64)
            first[which[::-1]] = np.arange(len(which))[::-1]
            raw = data.tobytes()
            chunks = [raw[a:b].decode("utf-8", "replace") for a, b in zip(starts[first[fresh]].tolist(), ends[first[fresh]].tolist(), strict=True)]
            self._remember(distinct[fresh], chunks)
        places = np.searchsorted(self.hashes, distinct)[which]
        begins, counts = self.begins[places].astype(np.int64), self.counts[places].astype(np.int64)
        ends_of = np.cumsum(counts)
        ids = self.pool[np.repeat(begins - (ends_of - counts), counts) + np.arange(counts.sum())]
        return ids, np.diff(np.append(0, ends_of)[np.searchsorted(starts, offsets)])


@lru_cache(maxsize=1)
def chunk_encoder(path: str) -> ChunkEncoder:
    """The encoder of a Python worker; it outlives tasks, so later ones know the words of earlier ones."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return ChunkEncoder(path)


def write_token_table(docs: DataFrame, path: str, tokenizer: str, end_id: int, ordered: bool = True) -> None:
    """Tokenise ``docs`` (doc_id, text), append ``end_id`` to each document, and write a token table.

    Documents lie in ascending order of ``doc_id`` (null first, equal ids by text), or in the order in which they are
    read if ``ordered`` is false, which saves the shuffle. A null text counts as empty. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    if ordered:
        docs = docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, start = chunk_encoder(tokenizer), TaskContext.get().partitionId(), 0
        for batch in batches:
            for rows, data, offsets in text_slices(batch, limit=SMALL_SLICE_BYTES):
                ids, lengths = encoder.encode(data, offsets)
                ids, lengths = np.insert(ids, np.cumsum(lengths), end_id), lengths + 1
                words, first, escapes = pack_ids(ids)
                row = (part, start, len(ids), rows.column("doc_id").to_pylist(), lengths.tolist(), words.tobytes(), first.tobytes(), escapes.tobytes())
                yield pa.RecordBatch.from_pylist([dict(zip(TOKEN_ROW.names, row, strict=True))], TOKEN_ROW)
                start += len(ids)

    docs.mapInArrow(encode, TOKEN_SCHEMA).write.option("compression", "zstd").parquet(path)


def read_token_table(spark: SparkSession, path: str) -> DataFrame:
    """The rows of a token table with ``start``, the number of ids in all rows before each.

    Rows carry their start within the task that wrote them. One total per such task, of which there are as many as
    partitions, gives the rest.
    """
    rows = spark.read.parquet(path)
    totals = [(r["part"], r["n"]) for r in rows.groupBy("part").agg(F.sum("n_tokens").alias("n")).orderBy("part").collect()]
    before, offsets = 0, []
    for part, n in totals:
        offsets.append((part, before))
        before += n
    parts = spark.createDataFrame(offsets, "part int, before bigint")
    return rows.join(F.broadcast(parts), "part").withColumn("start", F.col("before") + F.col("local_start")).drop("before", "local_start")


class TokenRow(NamedTuple):
    """A row of a token table, decoded."""

    start: int
    ids: np.ndarray
    doc_ids: pa.Array
    doc_tokens: np.ndarray


def token_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[TokenRow]:
    """Decode rows that ``read_token_table`` returns."""
    for batch in batches:
        for i in range(batch.num_rows):
            one = {name: batch.column(name)[i] for name in batch.schema.names}
            words, first, escapes = (np.frombuffer(one[name].as_buffer(), kind) for name, kind in (("words", np.uint64), ("block_words", np.int32), ("escapes", np.uint64)))
            yield TokenRow(one["start"].as_py(), unpack_ids(words, first, escapes, one["n_tokens"].as_py()), one["doc_ids"].values, one["doc_tokens"].values.to_numpy())


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of a token table: doc_id, start, n_tokens, ids_crc32 and ids.

    ``start`` counts the ids of all documents before it. ``ids_crc32`` is the checksum of the ids as little-endian
    unsigned 32-bit integers. A reader that doesn't use ``ids`` should call ``document_checksums``.
    """
    return _documents(spark, path, True)


def document_checksums(spark: SparkSession, path: str) -> DataFrame:
    """``read_documents`` without the ids themselves."""
    return _documents(spark, path, False)


def _documents(spark: SparkSession, path: str, with_ids: bool) -> DataFrame:
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in token_rows(batches):
            ends = np.cumsum(row.doc_tokens)
            starts = ends - row.doc_tokens
            raw = memoryview(row.ids.astype("<u4").tobytes())
            checksums = [zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
            columns = {"doc_id": row.doc_ids, "start": row.start + starts, "n_tokens": row.doc_tokens, "ids_crc32": pa.array(checksums, pa.int64())}
            if with_ids:
                columns["ids"] = pa.ListArray.from_arrays(pa.array(np.append(starts, len(row.ids)), pa.int32()), row.ids.astype(np.int64))
            yield pa.RecordBatch.from_pydict(columns)

    schema = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint" + ", ids array<bigint>" * with_ids
    return read_token_table(spark, path).mapInArrow(decode, schema)


def tokenize_to_table(docs: DataFrame, tokenizer: str, end_id: int = 2) -> DataFrame:
    """Write ``docs`` as an ordered token table in the shared folder and read back each document's checksum."""
    path = scratch_path(docs.sparkSession, "token-table")
    write_token_table(docs, path, tokenizer, end_id)
    return document_checksums(docs.sparkSession, path)
