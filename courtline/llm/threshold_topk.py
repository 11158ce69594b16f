"""Exact search for the highest inner products, in three phases with one threshold for all lists.

The components of the vectors are cut into slices, and each slice ranks the candidates by its part of the inner product. First,
every block of candidates resolves the leaders of its lists; the k-th best of all blocks is a score that the answer
can't fall below. A candidate whose parts are all under an equal share of that cutoff can't reach it. So, second, each
list gives only its entries at or above the share, and third, only those whose known parts could still reach the
cutoff get their exact score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtline.llm.vector_blocks import block_pairs, unpack, usable_vectors, vector_blocks
from courtline.session import write_through

BLOCK_VECTORS, QUERY_BLOCK = 4096, 512
SLICES = 2
SCALE = 256
NO_CUTOFF = -(2**63)
FOUND = "query_id bigint, vec_id bigint, score bigint"


def _parts(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query ids, candidate ids, and the part of each slice in each pair's inner product of scaled, floored components."""
    query_ids, queries = unpack(row, "q_")
    ids, vectors = unpack(row)
    queries, vectors = np.floor(SCALE * queries), np.floor(SCALE * vectors)
    if np.abs(queries).max() * np.abs(vectors).max() * queries.shape[1] >= 2**53:  # doubles would round
        queries, vectors = queries.astype(np.int64), vectors.astype(np.int64)
    slices = np.array_split(np.arange(queries.shape[1]), min(SLICES, queries.shape[1]))
    return query_ids, ids, np.stack([queries[:, s] @ vectors[:, s].T for s in slices])


def _found(query_ids: np.ndarray, ids: np.ndarray, query: np.ndarray, place: np.ndarray, scores: np.ndarray) -> pa.RecordBatch:
    columns = [query_ids[query], ids[place], scores.astype(np.int64)]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query_id", "vec_id", "score"])


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` highest inner products of each row of ``queries`` with the rows of ``vectors``: query_id, rank, vec_id, score.

    Both have vec_id and embedding; components count as floor(256 x). A row isn't its own partner; ties go to the smaller vec_id. Vectors that
    are null or have null or non-finite components are left out.
    """
    queries = usable_vectors(queries)
    candidates = write_through(vector_blocks(usable_vectors(vectors), BLOCK_VECTORS), "vector-blocks")

    def leaders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                query_ids, ids, parts = _parts(row)
                most = min(k + 1, len(ids))
                tops = np.sort(np.concatenate([np.argpartition(-p, most - 1, 1)[:, :most] for p in parts], 1), 1)
                fresh = np.column_stack([np.full(len(tops), True), tops[:, 1:] != tops[:, :-1]]) & (ids[tops] != query_ids[:, None])
                query, place = np.nonzero(fresh)
                yield _found(query_ids, ids, query, tops[query, place], parts[:, query, tops[query, place]].sum(0))

    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    firsts = block_pairs(vector_blocks(queries, QUERY_BLOCK), candidates).mapInArrow(leaders, FOUND)
    cutoffs = firsts.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").alias("cutoff"))
    queries = queries.join(cutoffs, "vec_id", "left").fillna(NO_CUTOFF, "cutoff")

    def resolve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                query_ids, ids, parts = _parts(row)
                cutoff = np.frombuffer(row["q_cutoffs"], np.int64)[:, None]
                share = cutoff / len(parts)
                listed = parts >= share
                reach = np.where(listed, parts, share).sum(0)  # a part that no list gave is below the share
                query, place = np.nonzero(listed.any(0) & (reach >= cutoff) & (ids != query_ids[:, None]))
                scores = parts[:, query, place].sum(0)
                enough = scores >= cutoff[query, 0]
                yield _found(query_ids, ids, query[enough], place[enough], scores[enough])

    found = block_pairs(vector_blocks(queries, QUERY_BLOCK), candidates).mapInArrow(resolve, FOUND)
    return found.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
