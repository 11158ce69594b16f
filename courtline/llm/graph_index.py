"""Approximate nearest neighbours with a pruned proximity graph for each shard of the vectors.

Each vector is a node. A greedy search through the graph so far proposes its neighbours; of those, relaxed pruning keeps
the nearest and drops every other that is much nearer to a kept one than to the node. What stays points in many
directions, so a search gets from a shard's centre to any place in few steps. Queries search every shard with a beam.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtline.llm.vector_blocks import BLOCK_ROW, BLOCK_SCHEMA, block_pairs, unpack, usable_vectors, vector_blocks
from courtline.session import write_through

SHARD_VECTORS, QUERY_BLOCK = 4096, 512
#: Edges of a node, nodes that a search keeps in view, and how much nearer a kept neighbour must be to rule another out.
DEGREE, BEAM, RELAXATION = 24, 64, 1.2
#: Nodes that are placed side by side while a graph is built.
BATCH = 1024


def beam_search(points: np.ndarray, graph: np.ndarray, entry: int, queries: np.ndarray, beam: int = BEAM, step: int = 4) -> tuple[np.ndarray, np.ndarray]:
    """For each query the ``beam`` nearest nodes found, nearest first, and their squared distances; -1 where there are no more."""
    rows = np.arange(len(queries))[:, None]
    seen = np.zeros((len(queries), len(points) + 1), bool)
    seen[:, [entry, -1]] = True  # node -1 stands for no node
    ids = np.full((len(queries), beam), -1)
    ids[:, 0] = entry
    distances = np.full(ids.shape, np.inf, points.dtype)
    distances[:, 0] = ((queries - points[entry]) ** 2).sum(1)
    waiting = ids >= 0
    norms = (points**2).sum(1)
    while waiting.any():
        ahead = np.where(waiting, distances, np.inf).astype(points.dtype)
        picks = np.argpartition(ahead, step, 1)[:, :step]
        nodes = np.where(waiting[rows, picks], ids[rows, picks], -1)
        waiting[rows, picks] = False
        near = np.where(nodes[:, :, None] >= 0, graph[nodes], -1).reshape(len(queries), -1)
        near.sort(1)
        near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
        near[seen[rows, near]] = -1
        seen[rows, near] = True
        found = norms[near] - 2 * np.matmul(points[near], queries[:, :, None])[:, :, 0] + (queries**2).sum(1)[:, None]
        found[near < 0] = np.inf
        ids, distances = np.concatenate([ids, near], 1), np.concatenate([distances, found], 1)
        waiting = np.concatenate([waiting, near >= 0], 1)
        best = np.argpartition(distances, beam, 1)[:, :beam]
        ids, distances, waiting = ids[rows, best], distances[rows, best], waiting[rows, best]
    order = np.argsort(distances, 1)
    return ids[rows, order], distances[rows, order]


def robust_prune(points: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, degree: int = DEGREE, relaxation: float = RELAXATION) -> np.ndarray:
    """Up to ``degree`` neighbours for each node among its candidates (-1: none), nearest first and in different directions."""
    candidates = np.sort(np.where(candidates == nodes[:, None], -1, candidates), 1)
    candidates[:, 1:][candidates[:, 1:] == candidates[:, :-1]] = -1
    rows = np.arange(len(nodes))
    places = points[candidates]
    own = ((places - points[nodes][:, None]) ** 2).sum(2)
    own[candidates < 0] = np.inf
    between = (places**2).sum(2)
    between = between[:, :, None] + between[:, None] - 2 * np.matmul(places, places.transpose(0, 2, 1))
    kept, left = np.full((len(nodes), degree), -1), own.copy()
    for i in range(degree):
        best = left.argmin(1)
        some = np.isfinite(left[rows, best])
        if not some.any():
            break
        kept[some, i] = candidates[rows, best][some]
        left[relaxation**2 * between[rows, best] <= own] = np.inf
        left[rows, best] = np.inf
    return kept


def build_graph(points: np.ndarray, seed: int = 0) -> tuple[np.ndarray, int]:
    """The neighbours of each node, and the node nearest to the centre, where searches start."""
    random, n, points = np.random.default_rng(seed), len(points), points.astype(np.float32)
    entry = int(((points - points.mean(0)) ** 2).sum(1).argmin())
    graph = random.integers(0, n, (n, DEGREE))
    for _ in range(2):
        order = random.permutation(n)
        for i in range(0, n, BATCH):
            nodes = order[i : i + BATCH]
            proposed, _ = beam_search(points, graph, entry, points[nodes])
            for j in range(0, len(nodes), 256):
                some = nodes[j : j + 256]
                graph[some] = robust_prune(points, some, np.concatenate([proposed[j : j + 256], graph[some]], 1))
            # The neighbours get edges back, and are pruned in their turn.
            source, target = np.repeat(nodes, DEGREE), graph[nodes].ravel()
            by = np.argsort(target, kind="stable")
            source, target = source[by][target[by] >= 0], target[by][target[by] >= 0]
            ends, first = np.unique(target, return_index=True)
            place = np.arange(len(target)) - np.repeat(first, np.diff(np.append(first, len(target))))
            back = np.full((len(ends), place.max(initial=0) + 1), -1)
            back[np.searchsorted(ends, target), place] = source
            for j in range(0, len(ends), 512):
                graph[ends[j : j + 512]] = robust_prune(points, ends[j : j + 512], np.concatenate([graph[ends[j : j + 512]], back[j : j + 512]], 1))
    return graph, entry


def build_index(vectors: DataFrame, shard_vectors: int = SHARD_VECTORS) -> DataFrame:
    """Index every row of ``vectors`` (vec_id, embedding): one row per shard with its vectors and their graph.

    Equal vectors of a shard share a node. Null and zero vectors and those with null or non-finite components are left out.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                _, points = unpack(row)
                distinct, node = np.unique(points, axis=0, return_inverse=True)
                graph, entry = build_graph(distinct)
                row |= {"points": distinct.tobytes(), "nodes": node.astype(np.int64).tobytes(), "graph": graph.astype(np.int32).tobytes(), "entry": entry}
                yield pa.RecordBatch.from_pylist([row], INDEX_ROW)

    shards = vector_blocks(_nonzero(vectors), shard_vectors)
    return write_through(shards.mapInArrow(build, INDEX_SCHEMA), "graph-index")


INDEX_ROW = pa.schema([*BLOCK_ROW, ("points", pa.binary()), ("nodes", pa.binary()), ("graph", pa.binary()), ("entry", pa.int32())])
INDEX_SCHEMA = f"{BLOCK_SCHEMA}, points binary, nodes binary, graph binary, entry int"


def _nonzero(vectors: DataFrame) -> DataFrame:
    return usable_vectors(vectors).where(F.exists("embedding", lambda x: x != 0))


def search_index(index: DataFrame, queries: DataFrame, k: int = 10, beam: int = BEAM) -> DataFrame:
    """The ``k`` nearest vectors found for each row of ``queries``, but for the row itself: query_id, rank, vec_id, score.

    ``score`` is the Euclidean distance. Ties go to the smaller vec_id.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                query_ids, wanted = unpack(row, "q_")
                ids, nodes = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["nodes"], np.int64)
                points = np.frombuffer(row["points"]).reshape(-1, wanted.shape[1])
                graph = np.frombuffer(row["graph"], np.int32).reshape(len(points), -1).astype(np.int64)
                found, _ = beam_search(points, graph, row["entry"], wanted, beam)
                # Of equal vectors the k + 1 smallest ids can matter: one may be the query's own.
                order = np.lexsort((ids, nodes))
                first, last = np.searchsorted(nodes[order], [np.arange(len(points)), np.arange(len(points)) + 1])
                found = found[:, : k + 1]
                query, place = np.nonzero(found >= 0)
                node = found[query, place]
                copies = np.minimum(last - first, k + 1)[node]
                which = np.repeat(first[node] - (np.cumsum(copies) - copies), copies) + np.arange(copies.sum())
                query, node = np.repeat(query, copies), np.repeat(node, copies)
                distance = np.sqrt(((wanted[query] - points[node]) ** 2).sum(1))
                other = query_ids[query] != ids[order][which]
                columns = [query_ids[query], ids[order][which], distance]
                yield pa.RecordBatch.from_arrays([pa.array(c[other]) for c in columns], ["query_id", "vec_id", "score"])

    blocks = vector_blocks(_nonzero(queries), QUERY_BLOCK)
    found = block_pairs(blocks, index).mapInArrow(search, "query_id bigint, vec_id bigint, score double")
    nearest = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
