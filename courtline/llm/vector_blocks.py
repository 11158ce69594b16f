"""Pack vectors into blocks of bounded size, and pair blocks of queries with blocks of candidates."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_ROW = pa.schema([("size", pa.int32()), ("block", pa.int64()), ("ids", pa.binary()), ("vectors", pa.binary()), ("cutoffs", pa.binary())])
BLOCK_SCHEMA = "size int, block bigint, ids binary, vectors binary, cutoffs binary"


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id, embedding and size of the vectors that have an id and only finite components."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    return (
        vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), "embedding", F.size("embedding").alias("size"))
        .where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & (F.col("size") > 0)).where(finite)
    )


def vector_blocks(vectors: DataFrame, block_rows: int) -> DataFrame:
    """Blocks of about ``block_rows`` rows of ``usable_vectors``, each of vectors of one size.

    Rows are dealt by the hash of id and vector, in order of id within a block. An optional column ``cutoff`` comes along.
    """
    blocks = max(1, -(-vectors.count() // block_rows))
    cutoff = F.col("cutoff") if "cutoff" in vectors.columns else F.lit(0).cast("bigint").alias("cutoff")

    def pack(table: pa.Table) -> pa.Table:
        table = table.sort_by("vec_id")
        ids, cutoffs = (table[c].to_numpy().astype(np.int64).tobytes() for c in ("vec_id", "cutoff"))
        data = table["embedding"].combine_chunks().flatten().to_numpy().astype(np.float64).tobytes()
        row = (table["size"][0].as_py(), table["block"][0].as_py(), ids, data, cutoffs)
        return pa.Table.from_pylist([dict(zip(BLOCK_ROW.names, row, strict=True))], BLOCK_ROW)

    dealt = vectors.select("size", F.pmod(F.xxhash64("vec_id", "embedding"), F.lit(blocks)).alias("block"), "vec_id", "embedding", cutoff)
    return dealt.groupBy("size", "block").applyInArrow(pack, BLOCK_SCHEMA)


def block_pairs(queries: DataFrame, candidates: DataFrame) -> DataFrame:
    """Each block of queries beside each block of candidates with vectors of its size, one pair a row.

    Columns of the queries' side start with ``q_``. Pairs are dealt by both blocks.
    """
    named = queries.select("size", *[F.col(c).alias(f"q_{c}") for c in queries.columns if c != "size"])
    places = candidates.select("size", "block").groupBy("size").agg(F.collect_set("block").alias("places"))
    return named.join(places, "size").withColumn("block", F.explode("places")).drop("places").join(candidates, ["size", "block"])


def unpack(row: dict, prefix: str = "") -> tuple[np.ndarray, np.ndarray]:
    """ids and vectors of a block."""
    ids = np.frombuffer(row[f"{prefix}ids"], np.int64)
    return ids, np.frombuffer(row[f"{prefix}vectors"]).reshape(len(ids), -1)
