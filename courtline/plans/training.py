"""Training, evaluation and scoring jobs for the team win-count model."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtline import tables
from courtline.operators import features as feats
from courtline.operators import model as M
from courtline.plans.features import run_team_season_win_model_inputs, training_dataset
from courtline.session import write_through
from courtline.sources.parquet import read_table
from courtline.sources.registry import ModelRegistry, ModelVersion, load_model
from courtline.sources.store import SnapshotStore


def complete_training_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return M.complete_rows(training_dataset(spark, source_dir))


def run_complete_training_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return complete_training_rows(spark, source_dir)


def run_train_test_split(spark: SparkSession, source_dir: str, fraction: float = 0.2, seed: int = 42) -> DataFrame:
    return M.train_test_split(complete_training_rows(spark, source_dir), "team_id", fraction, seed).select("team_id", "split")


def coefficient_rows(spark: SparkSession, intercept: float, coefficients: list[float], features: list[str]) -> DataFrame:
    schema = T.StructType(
        [T.StructField("term", T.StringType()), T.StructField("position", T.IntegerType()), T.StructField("coefficient", T.DoubleType())]
    )
    rows = [("intercept", 0, float(intercept))] + [(f, i + 1, float(c)) for i, (f, c) in enumerate(zip(features, coefficients))]
    return spark.createDataFrame(rows, schema)


def run_fit_win_count_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Least-squares coefficients on every complete training row, one row per term."""
    rows = complete_training_rows(spark, source_dir).persist()  # one row per team, read by both passes of the fit
    intercept, coefficients, _ = M.fit_least_squares(rows)
    rows.unpersist()
    return coefficient_rows(spark, intercept, coefficients, tables.MODEL_FEATURES)


def score(rows: DataFrame, model: ModelVersion) -> DataFrame:
    """Adds ``prediction``; every feature the model names must be a column of ``rows``."""
    missing = [f for f in model.feature_columns if f not in rows.columns]
    if missing:
        raise ValueError(f"input lacks model features: {missing}")
    return rows.withColumn("prediction", M.linear_prediction(model.intercept, model.coefficients, model.feature_columns))


def _registered(spark: SparkSession, source_dir: str, model_name: str, version: int | None) -> ModelVersion:
    return load_model(read_table(spark, source_dir, "model_versions"), model_name, version)


def run_regression_metrics(spark: SparkSession, source_dir: str, model_name: str = tables.MODEL_NAME, version: int | None = None) -> DataFrame:
    model = _registered(spark, source_dir, model_name, version)
    metrics = M.regression_metrics(score(complete_training_rows(spark, source_dir), model))
    return metrics.select(
        F.lit(model.model_name).alias("model_name"), F.lit(model.version).alias("model_version"), "row_count", "mae", "rmse", "r2"
    )


def predictions(training: DataFrame, model: ModelVersion) -> DataFrame:
    return score(training, model).select(
        "team_id",
        F.lit(model.model_name).alias("model_name"),
        F.lit(model.version).alias("model_version"),
        F.col("prediction").alias("predicted_regular_season_wins"),
    )


def run_score_training_dataset(
    spark: SparkSession,
    source_dir: str,
    model_name: str = tables.MODEL_NAME,
    version: int | None = None,
    store_root: str | None = None,
) -> DataFrame:
    """Predict wins for every team of the training table and publish the predictions table."""
    model = _registered(spark, source_dir, model_name, version)
    return SnapshotStore(spark, store_root).publish(predictions(training_dataset(spark, source_dir), model), "team_win_predictions")


def run_residuals_by_conference(spark: SparkSession, source_dir: str, model_name: str = tables.MODEL_NAME, version: int | None = None) -> DataFrame:
    model = _registered(spark, source_dir, model_name, version)
    training = training_dataset(spark, source_dir)
    rows = M.complete_rows(training, carried=("conference_id",))
    e = F.col("prediction") - F.col(tables.TARGET)
    return (
        score(rows, model)
        .groupBy("conference_id")
        .agg(
            F.count(F.lit(1)).alias("team_count"),
            F.avg(F.abs(e)).alias("mae"),
            F.sqrt(F.avg(e * e)).alias("rmse"),
            F.avg(e).alias("mean_error"),
        )
    )


def run_backtest_season_win_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """How well the model predicts each season from the seasons before it."""
    rows = M.complete_rows(run_team_season_win_model_inputs(spark, source_dir), carried=("season_year",))
    return M.backtest_by_season(write_through(rows, "season-model-inputs"))


RUN_SCHEMA = tables.MODEL_VERSIONS


def train_model(
    spark: SparkSession,
    training: DataFrame,
    versions: DataFrame,
    now: datetime,
    model_name: str = tables.MODEL_NAME,
    seed: int = 42,
    fraction: float = 0.2,
) -> DataFrame:
    """Split complete rows, fit on train rows, evaluate on test rows; return the new registry row."""
    rows = M.complete_rows(training)
    split = M.train_test_split(rows, "team_id", fraction, seed).cache()
    counts = {r["split"]: r["n"] for r in split.groupBy("split").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not counts:
        nulls = feats.feature_null_counts(training).filter("all_missing").select("column_name").collect()
        names = [r["column_name"] for r in nulls]
        split.unpersist()
        raise ValueError(f"no complete training rows; all-missing columns: {names}")
    train = split.filter(F.col("split") == "train")
    test = split.filter(F.col("split") == "test")
    intercept, coefficients, n_train = M.fit_least_squares(train)
    model = ModelVersion(model_name, 0, list(tables.MODEL_FEATURES), coefficients, intercept)
    metrics = M.regression_metrics(score(test, model)).first()
    split.unpersist()
    top = versions.filter(F.col("model_name") == model_name).agg(F.max("version").alias("v")).first()["v"]
    version = 1 if top is None else int(top) + 1
    run = (
        model_name,
        version,
        "linear_regression",
        tables.TRAINING_TABLE,
        list(tables.MODEL_FEATURES),
        tables.TARGET,
        coefficients,
        intercept,
        n_train,
        int(counts.get("test", 0)),
        (metrics["mae"], metrics["rmse"], metrics["r2"]),
        now,
    )
    return spark.createDataFrame([run], RUN_SCHEMA)


def run_train_win_count_model(
    spark: SparkSession,
    source_dir: str,
    registry_path: str,
    now: datetime | None = None,
    model_name: str = tables.MODEL_NAME,
    seed: int = 42,
    fraction: float = 0.2,
    store_root: str | None = None,
) -> DataFrame:
    """Training job: publish the training table, train, and append the run to the registry at ``registry_path``."""
    now = now or datetime.now(timezone.utc)
    store = SnapshotStore(spark, store_root)
    training = store.publish(training_dataset(spark, source_dir), tables.TRAINING_TABLE)
    registry = ModelRegistry(spark, registry_path)
    run = train_model(spark, training, registry.versions(), now, model_name, seed, fraction)
    registry.append(run)
    return run

