"""Cloud-warehouse connectors: any Spark data source addressed by a format name and options.

Account, database, schema, warehouse and role go in ``options`` under the
connector's own option names; nothing is read from the environment.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def warehouse_scan(spark: SparkSession, fmt: str, options: Mapping[str, str], table: str) -> DataFrame:
    return spark.read.format(fmt).options(**options).option("dbtable", table).load()


def warehouse_query(spark: SparkSession, fmt: str, options: Mapping[str, str], sql: str) -> DataFrame:
    return spark.read.format(fmt).options(**options).option("query", sql).load()


def warehouse_publish(df: DataFrame, fmt: str, options: Mapping[str, str], table: str) -> None:
    df.write.format(fmt).options(**options).option("dbtable", table).mode("overwrite").save()
