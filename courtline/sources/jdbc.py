"""JDBC sources and sinks with parallel, range-split reads.

A plain ``spark.read.jdbc(url, table)`` reads through one connection in one
task. ``jdbc_scan`` first asks the database for the id bounds (a one-row
query) and then lets Spark split the id range into ``num_partitions`` ranges,
each read by its own task; the first and last ranges are open-ended, so no row
is missed whatever the split.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _reader(spark: SparkSession, options: Mapping[str, str]):
    reader = spark.read.format("jdbc")
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader


def query_scan(spark: SparkSession, options: Mapping[str, str], sql: str) -> DataFrame:
    """Run ``sql`` inside the database and read its result."""
    return _reader(spark, options).option("query", sql).load()


def jdbc_scan(
    spark: SparkSession,
    options: Mapping[str, str],
    table: str,
    partition_column: str = "id",
    num_partitions: int | None = None,
    schema: T.StructType | None = None,
    fetch_size: int = 10_000,
) -> DataFrame:
    """Read a whole table split by ``partition_column`` ranges, cast to ``schema`` when given."""
    parts = num_partitions or spark.sparkContext.defaultParallelism
    bounds = query_scan(spark, options, f"SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi FROM {table}").first()
    reader = _reader(spark, options).option("dbtable", table).option("fetchsize", str(fetch_size))
    if bounds is not None and bounds[0] is not None and bounds[1] is not None and bounds[1] > bounds[0]:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(int(bounds[0])))
            .option("upperBound", str(int(bounds[1]) + 1))
            .option("numPartitions", str(parts))
        )
    df = reader.load()
    if schema is not None:
        lower = {c.lower(): c for c in df.columns}
        df = df.select(*[F.col(lower[f.name.lower()]).cast(f.dataType).alias(f.name) for f in schema.fields])
    return df


def jdbc_publish(df: DataFrame, options: Mapping[str, str], table: str, truncate: bool = True) -> None:
    """Replace ``table``'s rows; with ``truncate`` the table, its keys and defaults are kept."""
    writer = df.write.format("jdbc").mode("overwrite").option("dbtable", table).option("truncate", str(truncate).lower())
    for key, value in options.items():
        writer = writer.option(key, value)
    writer.save()
