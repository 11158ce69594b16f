"""Integrity jobs: rule checks, orphans, duplicate entry keys, name resolution and deletes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtline.operators import deletes as D
from courtline.operators import integrity as I
from courtline.sources.parquet import read_table, read_tables
from courtline.sources.store import SnapshotStore


def _sources(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return read_tables(spark, source_dir, *I.SOURCE_TABLES)


def run_check_source_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return I.check_rows(_sources(spark, source_dir))


def run_duplicate_source_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return I.duplicate_source_keys(_sources(spark, source_dir))


def run_orphan_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return I.orphan_rows(_sources(spark, source_dir))


def run_duplicate_entry_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return I.duplicate_entry_keys(read_table(spark, source_dir, "team_entries"), read_table(spark, source_dir, "roster_entries"))


def run_resolve_conference_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    return I.resolve_conference_ids(read_table(spark, source_dir, "team_entries"), read_table(spark, source_dir, "conferences"))


def run_resolve_roster_team_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    return I.resolve_roster_team_ids(read_table(spark, source_dir, "roster_entries"), read_table(spark, source_dir, "teams"))


def run_insert_new_roster_players(spark: SparkSession, source_dir: str) -> DataFrame:
    return I.new_roster_players(
        read_table(spark, source_dir, "roster_entries"), read_table(spark, source_dir, "teams"), read_table(spark, source_dir, "players")
    )


def run_delete_teams_cascade(spark: SparkSession, source_dir: str, team_ids: DataFrame, store_root: str | None = None) -> DataFrame:
    """Delete ``team_ids`` with their players and stats; publish the three tables; return removed rows."""
    src = _sources(spark, source_dir)
    removed = D.cascade_from_teams(src["teams"], src["players"], src["player_season_stats"], team_ids)
    store = SnapshotStore(spark, store_root)
    report = store.publish(D.removed_rows(removed), "deleted_rows")
    for name in ["teams", "players", "player_season_stats"]:
        store.publish(D.remaining(src[name], removed[name]), name)
    return report


def run_delete_conferences_restrict(
    spark: SparkSession, source_dir: str, conference_ids: DataFrame, store_root: str | None = None
) -> DataFrame:
    """Delete the requested conferences that have no teams; publish conferences; return each outcome."""
    src = _sources(spark, source_dir)
    store = SnapshotStore(spark, store_root)
    outcomes = store.publish(D.restrict_conference_deletes(src["conferences"], src["teams"], conference_ids), "conference_delete_outcomes")
    deleted = outcomes.filter("outcome = 'deleted'").select("conference_id")
    kept = src["conferences"].join(deleted, src["conferences"]["id"] == deleted["conference_id"], "left_anti")
    store.publish(kept, "conferences")
    return outcomes
