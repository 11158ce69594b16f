from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from courtline import tables
from courtline.plans import feature_process as jobs
from courtline.plans import reference_sql
from courtline.plans import snapshot
from courtline.sources.store import SnapshotStore

from .oracle import assert_matches

NOW = datetime(2027, 1, 1, tzinfo=timezone.utc)

PUBLISH = [
    ("player_derived_metrics", jobs.run_publish_player_metrics_features, "player_derived_metrics_features"),
    ("team_aggregated_stats", jobs.run_publish_team_aggregated_stats_features, "team_aggregated_stats_features"),
    ("team_roster_composition", jobs.run_publish_roster_composition_features, "team_roster_composition_features"),
    ("team_training_dataset", jobs.run_publish_training_dataset_features, "team_training_dataset_features"),
]


def test_republish_swaps_snapshot(spark, sf_dir, tmp_path):
    first = jobs.run_publish_roster_composition_features(spark, sf_dir, store_root=str(tmp_path))
    before = first.inputFiles()
    second = jobs.run_publish_roster_composition_features(spark, sf_dir, store_root=str(tmp_path))
    assert set(before).isdisjoint(second.inputFiles())
    assert spark.read.parquet(*before).exceptAll(second).count() == 0
    assert sorted(spark.table("team_roster_composition_features").inputFiles()) == sorted(second.inputFiles())


def test_conform_fails_instead_of_wrapping(spark):
    big = spark.createDataFrame([(1, 2**40)], "team_id bigint, player_count bigint")
    with pytest.raises(Exception, match="does not fit an int"):
        jobs.conform(big, "team_player_count_features", NOW).collect()


def test_snapshot_copies_whole_tables(spark, sf_dir, tmp_path):
    assert_matches(snapshot.run_snapshot_source_tables(spark, sf_dir, str(tmp_path)), reference_sql("snapshot_source_tables"), sf_dir)
    assert spark.table("players").schema == tables.PLAYERS


def test_create_declared_tables_once(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path / "fresh"))
    for name in tables.DECLARED_FEATURE_SCHEMAS:
        if spark.catalog.tableExists(name):
            spark.sql(f"DROP TABLE {name}")
    jobs.create_declared_tables(store)
    assert all(spark.table(n).count() == 0 for n in tables.DECLARED_FEATURE_SCHEMAS)


def test_conform_source_rows_keep_or_default_created_at(spark):
    rows = spark.createDataFrame([(1, "x", 2, "1-0", 1, 0, None)], tables.TEAMS).drop("created_at")
    out = jobs.conform(rows, "teams", NOW).collect()[0]
    assert out.created_at == NOW.replace(tzinfo=None)
    stamped = spark.createDataFrame([(1, "x", 2, "1-0", 1, 0, datetime(2020, 1, 1))], tables.TEAMS)
    assert jobs.conform(stamped, "teams", NOW).collect()[0].created_at == datetime(2020, 1, 1)


def test_snapshot_files_cover_id_ranges(spark, sf_dir, tmp_path):
    snapshot.run_snapshot_source_tables(spark, sf_dir, str(tmp_path), num_partitions=4).collect()
    files = spark.table("players").inputFiles()
    ranges = sorted((r["lo"], r["hi"]) for r in (spark.read.parquet(f).agg(F.min("id").alias("lo"), F.max("id").alias("hi")).first() for f in files))
    assert len(ranges) >= 2
    assert all(a[1] < b[0] for a, b in zip(ranges, ranges[1:]))


def test_store_ignores_temporary_views(spark, sf_dir, tmp_path):
    spark.range(0).createOrReplaceTempView("teams")
    published = snapshot.run_snapshot_source_tables(spark, sf_dir, str(tmp_path))
    assert {r.table_name for r in published.collect()} == {"conferences", "teams", "players", "player_season_stats"}
    assert SnapshotStore(spark, str(tmp_path)).read("teams").count() == spark.read.parquet(f"{sf_dir}/teams.parquet").count()
    spark.catalog.dropTempView("teams")


def test_query_scan_leaves_no_views(spark, sf_dir):
    found = snapshot.run_source_query_scan(spark, sf_dir, "SELECT COUNT(*) AS n FROM teams")
    assert not [t.name for t in spark.catalog.listTables() if t.isTemporary and t.name == "teams"]
    assert found.first()["n"] > 0
