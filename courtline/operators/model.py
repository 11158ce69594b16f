"""Win-count model: complete rows, seeded split, least-squares fit, metrics and scoring.

No data rows reach the driver. The fit aggregates a centred cross-product
matrix (17 x 17) on the executors and solves it locally; the split ranks rows
by a seeded hash through per-bucket counts, so no step funnels all rows into
one task.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtline.tables import MODEL_FEATURES, TARGET

HASH_BUCKETS = 1 << 16


def complete_rows(training: DataFrame, features: list[str] = MODEL_FEATURES, target: str = TARGET, key: str = "team_id", carried: tuple[str, ...] = ()) -> DataFrame:
    """Key, ``carried`` columns, features as doubles and the target; rows missing (NULL or NaN) any of them are dropped."""
    cols = [F.col(key), *carried, *[F.col(f).cast("double").alias(f) for f in features], F.col(target)]
    return training.select(*cols).dropna(subset=[*features, target])


def seeded_uniform32(seed: int | str, key: str | Column) -> Column:
    """A 32-bit value from the first 8 hex digits of md5('<seed>:<key>'), as a bigint."""
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), k.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def train_test_split(rows: DataFrame, key: str = "team_id", fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """Adds ``split``: the ceil(fraction * n) rows of lowest seeded hash (ties by key) are 'test'.

    The global rank comes from counting rows per hash bucket (at most 65,536
    buckets, a bounded table that is broadcast) plus a row number inside each
    bucket, so the split depends only on seed and key, never on partitioning.
    """
    hashed = rows.withColumn("_h", seeded_uniform32(seed, key)).withColumn("_b", (F.col("_h") / HASH_BUCKETS).cast("int"))
    counts = hashed.groupBy("_b").agg(F.count(F.lit(1)).alias("_c"))
    ordered = Window.orderBy("_b")
    offsets = counts.select(
        "_b",
        F.coalesce(F.sum("_c").over(ordered.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"),
        F.sum("_c").over(Window.partitionBy()).alias("_n"),
    )
    in_bucket = Window.partitionBy("_b").orderBy("_h", key)
    ranked = hashed.join(F.broadcast(offsets), "_b").withColumn("_rank", F.col("_off") + F.row_number().over(in_bucket))
    test_size = F.ceil(F.lit(float(fraction)) * F.col("_n"))
    return ranked.withColumn("split", F.when(F.col("_rank") <= test_size, "test").otherwise("train")).drop(
        "_h", "_b", "_off", "_n", "_rank"
    )


def fit_least_squares(rows: DataFrame, features: list[str] = MODEL_FEATURES, target: str = TARGET) -> tuple[float, list[float], int]:
    """Unpenalised least squares with an intercept; the minimum-norm slopes when solutions tie.

    Two aggregate passes over ``rows`` (means, then centred cross products) ship
    one row of 1 + 16 + 136 + 16 sums to the driver, which solves the small
    system. Returns (intercept, coefficients, row count). Fewer than two rows
    raise ValueError.
    """
    p = len(features)
    x = [F.col(f).cast("double") for f in features]
    y = F.col(target).cast("double")
    first = rows.agg(F.count(F.lit(1)).alias("n"), *[F.avg(c).alias(f"m{i}") for i, c in enumerate(x)], F.avg(y).alias("my")).first()
    n = int(first["n"])
    if n < 2:
        raise ValueError(f"a linear fit needs at least two rows, got {n}")
    means = np.array([first[f"m{i}"] for i in range(p)], dtype=float)
    my = float(first["my"])
    dx = [c - F.lit(float(means[i])) for i, c in enumerate(x)]
    dy = y - F.lit(my)
    pairs = [(i, j) for i in range(p) for j in range(i, p)]
    second = rows.agg(
        *[F.sum(dx[i] * dx[j]).alias(f"c{i}_{j}") for i, j in pairs], *[F.sum(dx[i] * dy).alias(f"y{i}") for i in range(p)]
    ).first()
    cov = np.zeros((p, p))
    for i, j in pairs:
        cov[i, j] = cov[j, i] = second[f"c{i}_{j}"]
    cxy = np.array([second[f"y{i}"] for i in range(p)], dtype=float)
    coef = min_norm_solve(cov, cxy, means, n)
    intercept = my - float(means @ coef)
    return intercept, [float(v) for v in coef], n


def min_norm_solve(cov: np.ndarray, cxy: np.ndarray, means: np.ndarray, n: int, tol: float = 1e-10) -> np.ndarray:
    """Minimum-norm solution of ``cov @ b = cxy`` for a centred cross-product matrix.

    Rank is judged on the correlation scale (so feature units do not matter);
    the null directions found there are mapped back and projected out, which
    gives the minimum-norm slopes in the original units.
    """
    p = cov.shape[0]
    sd = np.sqrt(np.clip(np.diag(cov), 0.0, None))
    # A constant column still shows rounding noise of about eps * |mean| per row.
    varying = (sd > 0) & (sd > 1e-9 * np.abs(means) * math.sqrt(n))
    b = np.zeros(p)
    idx = np.flatnonzero(varying)
    if idx.size == 0:
        return b
    s = sd[idx]
    corr = cov[np.ix_(idx, idx)] / np.outer(s, s)
    w, v = np.linalg.eigh(corr)
    keep = w > tol * max(float(w.max()), 1.0)
    inv = (v[:, keep] / w[keep]) @ v[:, keep].T
    b_sub = (inv @ (cxy[idx] / s)) / s
    null = v[:, ~keep] / s[:, None]
    if null.shape[1]:
        q, _ = np.linalg.qr(null)
        b_sub = b_sub - q @ (q.T @ b_sub)
    b[idx] = b_sub
    return b


def linear_prediction(intercept: float, coefficients: list[float], features: list[str]) -> Column:
    """intercept + sum(coefficient x feature column), bound by column name; NULL if a feature is NULL."""
    expr = F.lit(float(intercept))
    for name, coef in zip(features, coefficients, strict=True):
        expr = expr + F.lit(float(coef)) * F.col(name).cast("double")
    return expr


def regression_metrics(scored: DataFrame, label: str = TARGET, prediction: str = "prediction", keys: tuple[str, ...] = ()) -> DataFrame:
    """One row, or one per group of ``keys``: row_count, mae, rmse and r2 (1 or 0 when every label is equal; NULLs under two rows)."""
    e = F.col(label).cast("double") - F.col(prediction)
    agg = scored.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.avg(F.abs(e)).alias("_mae"),
        F.avg(e * e).alias("_mse"),
        F.sum(e * e).alias("_sse"),
        (F.var_pop(F.col(label).cast("double")) * F.count(F.lit(1))).alias("_sst"),
    )
    enough = F.col("row_count") >= 2
    r2 = (
        F.when(F.col("_sst") > 0, 1 - F.col("_sse") / F.col("_sst"))
        .when(F.col("_sse") == 0, F.lit(1.0))
        .otherwise(F.lit(0.0))
    )
    return agg.select(
        *keys,
        "row_count",
        F.when(enough, F.col("_mae")).alias("mae"),
        F.when(enough, F.sqrt("_mse")).alias("rmse"),
        F.when(enough, r2).alias("r2"),
    )


def backtest_by_season(rows: DataFrame, features: list[str] = MODEL_FEATURES) -> DataFrame:
    """Fit on all seasons before each one and measure the error on it: season_year, both row counts, mae, rmse and r2.

    ``rows`` are complete rows with ``season_year``. They are read twice per season, so they should be stored. Seasons with
    fewer than two earlier rows are left out. Only one count and one set of sums per season reach the driver.
    """
    counts = {r["season_year"]: r["count"] for r in rows.groupBy("season_year").count().collect()}
    fits = []
    for season in sorted(counts):
        if sum(n for s, n in counts.items() if s < season) >= 2:
            intercept, coefficients, n = fit_least_squares(rows.where(F.col("season_year") < season), features)
            fits.append((season, n, intercept, coefficients))
    models = rows.sparkSession.createDataFrame(fits, "season_year int, train_row_count bigint, intercept double, coefficients array<double>")
    terms = F.zip_with(F.array(*features), "coefficients", lambda x, b: x * b)
    scored = rows.join(F.broadcast(models), "season_year").withColumn("prediction", F.aggregate(terms, F.col("intercept"), lambda total, x: total + x))
    found = regression_metrics(scored, keys=("season_year", "train_row_count"))
    return found.withColumnRenamed("row_count", "test_row_count")
