"""Model registry table: one row per (model_name, version) with coefficients bound to feature names."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline import tables
from courtline.sources.parquet import is_missing


@dataclass(frozen=True)
class ModelVersion:
    model_name: str
    version: int
    feature_columns: list[str]
    coefficients: list[float]
    intercept: float


def load_model(versions: DataFrame, model_name: str = tables.MODEL_NAME, version: int | None = None) -> ModelVersion:
    """Fetch one registered version (the largest when ``version`` is None); unknown ones raise.

    Only the single selected registry row reaches the driver.
    """
    named = versions.filter(F.col("model_name") == model_name)
    if version is None:
        top = named.agg(F.max("version").alias("v")).first()["v"]
        if top is None:
            raise ValueError(f"model {model_name!r} has no registered version")
        version = int(top)
    row = named.filter(F.col("version") == version).select(
        "model_name", "version", "feature_columns", "coefficients", "intercept"
    ).first()
    if row is None:
        raise ValueError(f"model {model_name!r} has no version {version}")
    return ModelVersion(row["model_name"], int(row["version"]), list(row["feature_columns"]), list(row["coefficients"]), float(row["intercept"]))


class ModelRegistry:
    """A Parquet registry folder; new runs are appended as new files."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def versions(self) -> DataFrame:
        try:
            return self.spark.read.schema(tables.MODEL_VERSIONS).parquet(self.path)
        except AnalysisException as error:
            if not is_missing(error):
                raise
            return self.spark.createDataFrame([], tables.MODEL_VERSIONS)

    def append(self, runs: DataFrame) -> None:
        runs.select(*tables.MODEL_VERSIONS.fieldNames()).write.mode("append").parquet(self.path)
