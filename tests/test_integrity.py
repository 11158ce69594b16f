import pytest
from pyspark.sql import functions as F

from courtline import tables
from courtline.operators import deletes as D
from courtline.operators import integrity as I
from courtline.plans import integrity as jobs
from courtline.plans import reference_sql

from .oracle import assert_matches

CASES = [
    ("check_source_rows", jobs.run_check_source_rows),
    ("orphan_rows", jobs.run_orphan_rows),
    ("duplicate_entry_keys", jobs.run_duplicate_entry_keys),
    ("resolve_conference_ids", jobs.run_resolve_conference_ids),
    ("resolve_roster_team_ids", jobs.run_resolve_roster_team_ids),
    ("insert_new_roster_players", jobs.run_insert_new_roster_players),
]


@pytest.mark.parametrize("name,job", CASES, ids=[c[0] for c in CASES])
def test_integrity_job_matches_sql(spark, sf_dir, name, job):
    assert_matches(job(spark, sf_dir), reference_sql(name), sf_dir)


@pytest.mark.parametrize("name,job", CASES, ids=[c[0] for c in CASES])
def test_integrity_job_on_odd_rows(spark, data_root, name, job):
    odd = f"{data_root}/odd"
    assert_matches(job(spark, odd), reference_sql(name), odd)


def test_rules_name_every_broken_rule(spark):
    teams = spark.createDataFrame(
        [(1, "a", 1, "0-0", 0, 0, None), (2, None, 1, "x", -1, 3, None), (3, "c", 1, "1-1", 1, 1, None)], tables.TEAMS
    )
    players = spark.createDataFrame([(9, "p", 1, None, None, 0, None, None)], tables.PLAYERS)
    stats = spark.createDataFrame([(5, 9, 2026, 10, 1, 2, 1, 1, 3, 1, 0, 0, 0, 0, 0, 0, 0, 0, None)], tables.PLAYER_SEASON_STATS)
    conferences = spark.createDataFrame([], tables.CONFERENCES)
    got = {(r.table_name, r.id): r.rules for r in I.check_rows({"teams": teams, "players": players, "player_season_stats": stats, "conferences": conferences}).collect()}
    assert got[("teams", 1)] == ["no_games", "not_null:created_at"]
    assert got[("teams", 2)] == ["negative:regular_season_wins", "not_null:created_at", "not_null:team_name"]
    assert got[("players", 9)] == ["height_not_positive", "not_null:created_at"]
    assert got[("player_season_stats", 5)] == ["made_gt_attempts:two_point", "not_null:created_at"]


def test_cascade_and_restrict(spark):
    teams = spark.createDataFrame([(1, "a", 7, "1-0", 1, 0, None), (2, "b", 7, "1-0", 1, 0, None)], tables.TEAMS)
    players = spark.createDataFrame(
        [(10, "x", 1, None, None, None, None, None), (11, "y", 2, None, None, None, None, None), (12, "z", 99, None, None, None, None, None)],
        tables.PLAYERS,
    )
    stats = spark.createDataFrame(
        [(100 + i, pid, 2026, *[0] * 15, None) for i, pid in enumerate([10, 11, 12, 12])], tables.PLAYER_SEASON_STATS
    )
    ids = spark.createDataFrame([(1,), (99,)], "id bigint")
    removed = D.removed_rows(D.cascade_from_teams(teams, players, stats, ids))
    assert sorted(tuple(r) for r in removed.collect()) == sorted(
        [("teams", 1), ("players", 10), ("players", 12), ("player_season_stats", 100), ("player_season_stats", 102), ("player_season_stats", 103)]
    )
    empty = spark.createDataFrame([], "id bigint")
    assert D.removed_rows(D.cascade_from_teams(teams, players, stats, empty)).count() == 0
    conferences = spark.createDataFrame([(7, "A", "A", None), (8, "B", "B", None)], tables.CONFERENCES)
    asked = spark.createDataFrame([(7,), (8,), (9,)], "id bigint")
    got = {r.conference_id: (r.outcome, r.team_count) for r in D.restrict_conference_deletes(conferences, teams, asked).collect()}
    assert got == {7: ("refused", 2), 8: ("deleted", 0), 9: ("absent", 0)}


def test_delete_job_publishes_remaining_rows(spark, sf_dir, tmp_path):
    ids = spark.read.parquet(f"{sf_dir}/players.parquet").select(F.col("team_id").alias("id")).distinct().limit(0)
    removed = jobs.run_delete_teams_cascade(spark, sf_dir, ids, store_root=str(tmp_path))
    assert removed.count() == 0
    assert spark.table("players").count() == spark.read.parquet(f"{sf_dir}/players.parquet").count()


def test_duplicate_source_keys_matches_sql(spark, sf_dir, data_root):
    for folder in (sf_dir, f"{data_root}/odd"):
        assert_matches(jobs.run_duplicate_source_keys(spark, folder), reference_sql("duplicate_source_keys"), folder)


def test_duplicate_keys_found(spark):
    teams = spark.createDataFrame(
        [(1, "a", 7, "1-0", 1, 0, None), (1, "b", 7, "1-0", 1, 0, None), (3, "b", 7, "1-0", 1, 0, None)], tables.TEAMS
    )
    empty = {t: spark.createDataFrame([], tables.SCHEMAS[t]) for t in I.SOURCE_TABLES}
    got = {(r.key_columns, r.key_value): r.row_count for r in I.duplicate_source_keys({**empty, "teams": teams}).collect()}
    assert got == {("id", "1"): 2, ("team_name", "b"): 2}
