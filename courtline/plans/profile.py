"""Profile published feature tables, from any application that can reach the store."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from courtline import tables
from courtline.operators.profile import column_profile
from courtline.plans.feature_process import run_refresh_all_features
from courtline.sources.store import SnapshotStore


def profile_published_features(spark: SparkSession, store_root: str | None = None) -> DataFrame:
    """Profile every column of the eight feature tables' current snapshots, found through the store's own commits."""
    store = SnapshotStore(spark, store_root)
    return reduce(DataFrame.unionByName, (column_profile(store.read(name), name) for name in tables.FEATURE_TABLES))


def run_profile_feature_store(spark: SparkSession, source_dir: str, now: datetime | None = None, store_root: str | None = None) -> DataFrame:
    """Publish all feature tables, then profile them from a session that knows the store's location only."""
    run_refresh_all_features(spark, source_dir, now, store_root)
    return profile_published_features(spark.newSession(), store_root)
