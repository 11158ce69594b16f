"""Land the four source tables as columnar snapshots, and run callers' SQL against the source."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline import tables
from courtline.operators.integrity import SOURCE_TABLES
from courtline.sources.jdbc import jdbc_scan, query_scan
from courtline.sources.parquet import read_table
from courtline.sources.store import SnapshotStore


def snapshot_tables(
    spark: SparkSession, read: Callable[[str], DataFrame], store: SnapshotStore, split_by_id: int | None = None
) -> DataFrame:
    """Copy each source table whole, with its declared types, into a snapshot of the same name.

    With ``split_by_id`` the rows are range-partitioned on id into that many
    tasks first, so each snapshot file covers one id range (file statistics then
    prune id lookups). Returns one row per table: row_count, min_id and max_id
    of the copied rows, each computed from the written snapshot in one aggregate.
    """
    summaries = []
    for name in SOURCE_TABLES:
        schema = tables.SCHEMAS[name]
        df = read(name).select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
        if split_by_id:
            df = df.repartitionByRange(split_by_id, "id")
        copied = store.publish(df, name)
        summaries.append(
            copied.agg(F.count(F.lit(1)).alias("row_count"), F.min("id").alias("min_id"), F.max("id").alias("max_id")).select(
                F.lit(name).alias("table_name"), "row_count", "min_id", "max_id"
            )
        )
    out = summaries[0]
    for s in summaries[1:]:
        out = out.unionByName(s)
    return out


def run_snapshot_from_jdbc(
    spark: SparkSession, options: Mapping[str, str], store_root: str | None = None, num_partitions: int | None = None
) -> DataFrame:
    """Snapshot the source tables from a JDBC database, each read split by id range across tasks."""

    def read(name: str) -> DataFrame:
        return jdbc_scan(spark, options, name, "id", num_partitions, tables.SCHEMAS[name])

    return snapshot_tables(spark, read, SnapshotStore(spark, store_root))


def run_snapshot_source_tables(
    spark: SparkSession, source_dir: str, store_root: str | None = None, num_partitions: int | None = None
) -> DataFrame:
    """Snapshot the source tables from a Parquet source folder, split across tasks by id range."""

    def read(name: str) -> DataFrame:
        return read_table(spark, source_dir, name)

    parts = num_partitions or spark.sparkContext.defaultParallelism
    return snapshot_tables(spark, read, SnapshotStore(spark, store_root), parts)


def jdbc_query(spark: SparkSession, options: Mapping[str, str], sql: str) -> DataFrame:
    """A caller's SQL, run inside the JDBC source."""
    return query_scan(spark, options, sql)


def run_source_query_scan(spark: SparkSession, source_dir: str, sql: str) -> DataFrame:
    """A caller's SQL over the source tables of a Parquet folder (as views named like the tables)."""
    for name in SOURCE_TABLES:
        read_table(spark, source_dir, name).createOrReplaceTempView(name)
    try:
        return spark.sql(sql)
    finally:
        # The query is analysed by now; views left behind would hide published tables of the same names.
        for name in SOURCE_TABLES:
            spark.catalog.dropTempView(name)
