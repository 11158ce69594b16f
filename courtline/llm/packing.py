"""Pack documents into training sequences of a fixed length: concatenate their tokens and cut.

The first pass tokenises each partition, keeps its ids as a token table and totals them. Prefix sums over those
totals place every document in one long run of tokens, without a shuffle. The second pass cuts the run into windows.
A window that crosses from one row of the table into the next gets a boundary record from each; only those meet again
when sequences are put together.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.llm.tokens import read_token_table, token_rows, write_token_table
from courtline.session import scratch_path

SEQUENCE_TOKENS = 2048

PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, offset bigint"
)


def token_run(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """First pass: the documents' ids, each row with its place in the run of all tokens.

    Documents follow one another as they are read. A null text counts as empty; every document ends with ``end_id``.
    """
    path = scratch_path(docs.sparkSession, "packing-tokens")
    write_token_table(docs, path, tokenizer, end_id, ordered=False)
    return read_token_table(docs.sparkSession, path)


def cut_pieces(run: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Second pass: one row per piece of a document within a sequence.

    ``start`` counts the document's ids before the piece, ``offset`` the ids before it in its sequence, and
    ``ids_crc32`` is the checksum of its ids as little-endian unsigned 32-bit integers. Each id lies in exactly one
    piece. All sequences but the last are full, so at most ``sequence_tokens - 1`` places are padding.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in token_rows(batches):
            ids = memoryview(row.ids.astype("<u4").tobytes())
            doc_starts = np.cumsum(row.doc_tokens) - row.doc_tokens
            windows = np.arange(-row.start % sequence_tokens, len(row.ids), sequence_tokens)
            starts = np.union1d(doc_starts, windows)
            ends = np.append(starts[1:], len(row.ids))
            doc = np.searchsorted(doc_starts, starts, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [
                    row.doc_ids.take(pa.array(doc)),
                    pa.array(starts - doc_starts[doc]),
                    pa.array(ends - starts),
                    pa.array([zlib.crc32(ids[4 * a : 4 * b]) for a, b in zip(starts.tolist(), ends.tolist(), strict=True)], pa.int64()),
                    pa.array(row.doc_tokens[doc]),
                    pa.array((row.start + starts) // sequence_tokens),
                    pa.array((row.start + starts) % sequence_tokens),
                ],
                ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"],
            )

    return run.mapInArrow(cut, PIECE_SCHEMA)


def sequences(run: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS, pad_id: int = 0) -> DataFrame:
    """The packed sequences themselves: sequence_id and ids, the last one padded with ``pad_id``.

    Windows inside a row of the run come out whole. The parts of the windows that cross its two ends are joined by
    sequence, so only they are shuffled.
    """

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in token_rows(batches):
            cuts = np.union1d([0, len(row.ids)], np.arange(-row.start % sequence_tokens, len(row.ids), sequence_tokens)).astype(np.int64)
            lengths = np.diff(cuts)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array((row.start + cuts[:-1]) // sequence_tokens),
                    pa.array((row.start + cuts[:-1]) % sequence_tokens),
                    pa.array(lengths == sequence_tokens),
                    pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(row.ids.astype(np.int64))),
                ],
                ["sequence_id", "offset", "whole", "ids"],
            )

    parts = run.mapInArrow(windows, "sequence_id bigint, offset bigint, whole boolean, ids array<bigint>")
    joined = (
        parts.where("NOT whole")
        .groupBy("sequence_id")
        .agg(F.array_sort(F.collect_list(F.struct("offset", "ids"))).alias("parts"))
        .select("sequence_id", F.flatten("parts.ids").alias("ids"))
        .select("sequence_id", F.concat("ids", F.array_repeat(F.lit(pad_id).cast("bigint"), F.lit(sequence_tokens) - F.size("ids"))).alias("ids"))
    )
    return parts.where("whole").select("sequence_id", "ids").unionByName(joined)


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 1, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pack ``docs`` (doc_id, text; other columns are ignored) and return the pieces of ``cut_pieces``."""
    return cut_pieces(token_run(docs, tokenizer, end_id), sequence_tokens)
