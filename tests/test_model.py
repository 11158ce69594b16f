import math
from datetime import datetime, timezone

import numpy as np
import pytest
from pyspark.sql import functions as F

from courtline import tables
from courtline.operators import model as M
from courtline.plans import training as jobs
from courtline.sources.registry import ModelRegistry

CASES = [
    ("complete_training_rows", jobs.run_complete_training_rows),
    ("train_test_split", jobs.run_train_test_split),
    ("regression_metrics", jobs.run_regression_metrics),
    ("residuals_by_conference", jobs.run_residuals_by_conference),
]


def test_split_sizes_and_partition_independence(spark):
    rows = spark.range(1, 12).withColumnRenamed("id", "team_id")
    a = M.train_test_split(rows).collect()
    b = M.train_test_split(rows.repartition(5)).collect()
    assert sum(r.split == "test" for r in a) == 3 and len(a) == 11
    assert {(r.team_id, r.split) for r in a} == {(r.team_id, r.split) for r in b}
    big = spark.range(1, 1001).withColumnRenamed("id", "team_id")
    counts = {r.split: r["count"] for r in M.train_test_split(big).groupBy("split").count().collect()}
    assert counts == {"test": 200, "train": 800}


def _fit(spark, xs, ys):
    names = [f"x{i}" for i in range(len(xs[0]))]
    df = spark.createDataFrame([(*map(float, x), float(y)) for x, y in zip(xs, ys)], [*names, "y"])
    return M.fit_least_squares(df, names, "y")


def test_fit_golden_cases(spark):
    b0, b, n = _fit(spark, [[0], [1], [2]], [1, 3, 5])
    assert n == 3 and b0 == pytest.approx(1) and b == pytest.approx([2])
    b0, b, _ = _fit(spark, [[0, 0], [1, 1], [2, 2]], [1, 3, 5])
    assert b0 == pytest.approx(1) and b == pytest.approx([1, 1])
    with pytest.raises(ValueError):
        _fit(spark, [[1]], [1])


def test_fit_matches_numpy_min_norm(spark):
    rng = np.random.default_rng(7)
    x = rng.normal(size=(40, 5)) * [1, 100, 0.01, 5, 1]
    x[:, 3] = 2 * x[:, 0] - x[:, 1] / 100  # an exact linear dependence
    x[:, 4] = 3.0  # a constant column
    y = x @ [1.5, -0.02, 30, 0.7, 2] + rng.normal(size=40)
    b0, b, _ = _fit(spark, x.tolist(), y.tolist())
    xc = x - x.mean(axis=0)
    expected, *_ = np.linalg.lstsq(xc, y - y.mean(), rcond=None)
    assert np.allclose(b, expected, rtol=1e-7, atol=1e-9)
    assert b0 == pytest.approx(y.mean() - x.mean(axis=0) @ expected, rel=1e-7)


def test_fit_on_training_rows_matches_numpy(spark, sf_dir):
    rows = jobs.complete_training_rows(spark, sf_dir)
    b0, b, n = M.fit_least_squares(rows)
    pdf = rows.toPandas()
    x = pdf[tables.MODEL_FEATURES].to_numpy()
    y = pdf[tables.TARGET].to_numpy(dtype=float)
    design = np.column_stack([np.ones(len(y)), x])
    expected, *_ = np.linalg.lstsq(design, y, rcond=None)
    fitted = design @ np.array([b0, *b])
    assert np.allclose(fitted, design @ expected, rtol=1e-6, atol=1e-6)
    coef = jobs.run_fit_win_count_model(spark, sf_dir).orderBy("position").collect()
    assert [r.term for r in coef] == ["intercept", *tables.MODEL_FEATURES]


def test_metrics_golden(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 2.0), (3.0, 5.0)], ["y", "prediction"])
    m = M.regression_metrics(df, "y").first()
    assert m.mae == pytest.approx(2 / 3) and m.rmse == pytest.approx(math.sqrt(4 / 3)) and m.r2 == pytest.approx(-1)
    same = spark.createDataFrame([(2.0, 2.0), (2.0, 2.0)], ["y", "prediction"])
    assert M.regression_metrics(same, "y").first().r2 == 1.0
    off = spark.createDataFrame([(2.0, 2.0), (2.0, 3.0)], ["y", "prediction"])
    assert M.regression_metrics(off, "y").first().r2 == 0.0
    one = spark.createDataFrame([(2.0, 3.0)], ["y", "prediction"])
    assert M.regression_metrics(one, "y").first().mae is None


def test_training_job_registers_next_version(spark, sf_dir, tmp_path):
    registry = str(tmp_path / "registry")
    spark.read.parquet(f"{sf_dir}/model_versions.parquet").write.parquet(registry)
    now = datetime(2027, 1, 1, tzinfo=timezone.utc)
    run = jobs.run_train_win_count_model(spark, sf_dir, registry, now, store_root=str(tmp_path / "store")).first()
    assert run.version == 4 and run.model_type == "linear_regression"
    assert run.train_row_count + run.test_row_count == jobs.complete_training_rows(spark, sf_dir).count()
    assert run.test_row_count == math.ceil(0.2 * (run.train_row_count + run.test_row_count))
    mine = ModelRegistry(spark, registry).versions().filter(F.col("model_name") == tables.MODEL_NAME)
    assert mine.filter(F.col("version") == 4).count() == 1


def test_training_job_names_all_missing_columns(spark, sf_dir):
    training = jobs.training_dataset(spark, sf_dir).withColumn("avg_height_inches", F.lit(None).cast("double"))
    versions = spark.createDataFrame([], tables.MODEL_VERSIONS)
    with pytest.raises(ValueError, match="avg_height_inches"):
        jobs.train_model(spark, training, versions, datetime(2027, 1, 1, tzinfo=timezone.utc))


def test_scoring_fails_on_missing_feature_or_version(spark, sf_dir):
    from courtline.sources.registry import load_model

    versions = spark.read.parquet(f"{sf_dir}/model_versions.parquet")
    model = load_model(versions)
    assert model.version == 3
    rows = jobs.training_dataset(spark, sf_dir).drop("player_count")
    with pytest.raises(ValueError, match="player_count"):
        jobs.score(rows, model)
    with pytest.raises(ValueError):
        load_model(versions, version=99)
    with pytest.raises(ValueError):
        load_model(versions, model_name="no_such_model")


@pytest.mark.parametrize("n,test", [(1, 1), (2, 1), (5, 1), (10, 2), (11, 3)])
def test_split_size_is_ceiling(spark, n, test):
    rows = spark.range(1, n + 1).withColumnRenamed("id", "team_id")
    got = M.train_test_split(rows).filter("split = 'test'").count()
    assert got == test == math.ceil(0.2 * n)
