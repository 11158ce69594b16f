"""Parquet table folders: one ``<name>.parquet`` file or folder per table."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from courtline import tables


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def stream_path(base_dir: str, name: str) -> str:
    """Path a file stream can watch: a glob, which also covers a single-file table."""
    return table_path(base_dir, name) + "*"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema (when it has one), so column types never drift."""
    reader = spark.read
    schema = tables.SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base_dir, name))


def read_tables(spark: SparkSession, base_dir: str, *names: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, base_dir, name) for name in names}


def is_missing(error: AnalysisException) -> bool:
    """Whether a read failed because nothing is at its path yet, and not for another reason."""
    return error.getCondition() == "PATH_NOT_FOUND"
