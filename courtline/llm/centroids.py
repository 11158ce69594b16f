"""Cluster vectors around centroids in exact integer arithmetic, with Spark's own expressions only.

Vectors become arrays of integers once. In each round every vector goes to the nearest centroid, whose numbers are literals
of the plan, and one sum per component and cluster gives the next centroids. Only these sums, a row for each
cluster, reach the driver. Integers make the result the same for every order of rows and every partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtline.session import write_through

Centroids = list[list[int]]


def integer_vectors(vectors: DataFrame, components: int, scale: int) -> DataFrame:
    """vec_id and ``v``, floor(scale * x) of each component x of ``embedding``, taken as a double.

    Vectors that are null, hold a null or non-finite component or another number of ``components`` are left out.
    """
    x = F.transform("embedding", lambda x: F.floor(F.lit(float(scale)) * x.cast("double")))
    whole = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return vectors.where((F.size("embedding") == components) & whole).select(F.col("vec_id").cast("bigint").alias("vec_id"), x.alias("v"))


def nearest(centroids: Centroids) -> Column:
    """For vectors ``v``, the struct of the squared ``distance`` to the nearest centroid and its number, ``cluster``.

    The smaller number wins a tie. As |v - c|^2 = |v|^2 + (|c|^2 - 2vc), the bracket alone says which centroid is nearest.
    """
    brackets = []
    for i, centroid in enumerate(centroids):
        literal = f"cast(split('{','.join(str(-2 * x) for x in centroid)}', ',') AS array<bigint>)"
        bracket = f"aggregate(zip_with(v, {literal}, (x, c) -> x * c), {sum(x * x for x in centroid)}L, (total, x) -> total + x)"
        brackets.append(f"struct({bracket} AS bracket, {i} AS cluster)")
    square = "aggregate(v, 0L, (total, x) -> total + x * x)"
    return F.expr(f"transform(array(array_min(array({', '.join(brackets)}))), near -> struct({square} + near.bracket AS distance, near.cluster))[0]")


def first_centroids(vectors: DataFrame, clusters: int, seed: int) -> Centroids:
    """The vectors with the smallest SHA-256 of ``<seed>:<vec_id>`` in hexadecimal; those without an id come last."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    return [list(row["v"]) for row in vectors.orderBy(order.asc_nulls_last(), "v").limit(clusters).collect()]


def moved_centroids(vectors: DataFrame, centroids: Centroids) -> Centroids:
    """Floor of the mean of each centroid's vectors; a centroid without any stays."""
    sums = [F.sum(F.get("v", F.lit(i))).alias(f"s{i}") for i in range(len(centroids[0]))]
    moved = list(centroids)
    for row in vectors.select("v", nearest(centroids)["cluster"].alias("cluster")).groupBy("cluster").agg(F.count("*").alias("n"), *sums).collect():
        moved[row["cluster"]] = [row[f"s{i}"] // row["n"] for i in range(len(sums))]
    return moved


def cluster_vectors(vectors: DataFrame, components: int = 64, scale: int = 64, clusters: int = 16, rounds: int = 3, seed: int = 1) -> DataFrame:
    """Assign each vector (vec_id, embedding) to one of ``clusters`` centroids that follow their vectors for some rounds.

    Returns vec_id, cluster, distance (squared), cluster_inertia and inertia (its sum over the cluster and over all), and
    ``centroid``, the integers of the cluster's centroid. Vectors that ``integer_vectors`` leaves out have no row; repeated rows
    count and return as often as they are there. With fewer vectors than clusters each starts as a centroid. Other columns are
    ignored. Components so large that squared distances exceed 64 bits fail the job.
    """
    spark = vectors.sparkSession
    whole = write_through(integer_vectors(vectors, components, scale), "integer-vectors")
    centroids = first_centroids(whole, clusters, seed)
    if not centroids:
        nothing = "cast(null AS int) AS cluster", *(f"cast(null AS bigint) AS {c}" for c in ("distance", "cluster_inertia", "inertia")), "v AS centroid"
        return whole.selectExpr("vec_id", *nothing)
    for _ in range(rounds):
        centroids = moved_centroids(whole, centroids)
    assigned = write_through(whole.select("vec_id", nearest(centroids).alias("near")).select("vec_id", "near.cluster", "near.distance"), "clusters")
    inertia = {row["cluster"]: row["inertia"] for row in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    totals = [(i, inertia[i], sum(inertia.values()), centroids[i]) for i in inertia]
    of_cluster = spark.createDataFrame(totals, "cluster int, cluster_inertia bigint, inertia bigint, centroid array<bigint>")
    return assigned.join(F.broadcast(of_cluster), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")
