import pytest

from courtline.operators import features as F
from courtline.plans import features as jobs
from courtline.tables import PLAYERS, PLAYER_SEASON_STATS, TEAMS

CASES = [
    ("player_derived_metrics", jobs.run_player_derived_metrics),
    ("team_aggregated_stats", jobs.run_team_aggregated_stats),
    ("team_season_aggregated_stats", jobs.run_team_season_aggregated_stats),
    ("team_roster_composition", jobs.run_team_roster_composition),
    ("team_training_dataset", jobs.run_team_training_dataset),
    ("team_win_percentage", jobs.run_team_win_percentage),
    ("team_player_count", jobs.run_team_player_count),
    ("conference_team_count", jobs.run_conference_team_count),
    ("conference_win_rate", jobs.run_conference_win_rate),
    ("training_feature_null_counts", jobs.run_training_feature_null_counts),
]


def _golden_team(spark):
    counters = {
        "A": [100, 20, 10, 20, 8, 5, 4, 40, 10, 30, 5, 2, 6, 4, 10],
        "B": [100, 80, 20, 0, 0, 10, 5, 13, 9, 10, 0, 0, 0, 3, 1],
        "C": [0] * 15,
    }
    players = spark.createDataFrame(
        [
            (1, "A", 7, "G", "FR", 72, None, None),
            (2, "B", 7, "F", "SR", 80, None, None),
            (3, "C", 7, "g", None, None, None, None),
            (4, "D", 7, "C", "GR", 85, None, None),
        ],
        PLAYERS,
    )
    stats = spark.createDataFrame(
        [(10 + i, i, 2026, *counters[n], None) for i, n in [(1, "A"), (2, "B"), (3, "C")]], PLAYER_SEASON_STATS
    )
    return players, stats


def test_golden_player_rows(spark):
    players, stats = _golden_team(spark)
    rows = {r.player_name: r for r in F.player_derived_metrics(players, stats).collect()}
    assert set(rows) == {"A", "B", "C"}
    a, b, c = rows["A"], rows["B"], rows["C"]
    assert a.total_points == 48 and a.estimated_games_played == 4
    assert a.rebounds_per_estimated_game == 10 and a.assists_per_estimated_game == 10
    assert a.triple_double_candidate_flag == 1 and a.high_impact_player_flag == 1
    assert b.total_points == 45 and b.points_per_minute == 0.45
    assert b.high_impact_player_flag == 0 and b.triple_double_candidate_flag == 0
    assert b.three_point_percentage is None and b.non_offensive_foul_turnovers == 0
    assert c.estimated_games_played == 1 and c.points_per_minute is None and c.two_point_percentage is None
    assert c.points_per_estimated_game == 0 and c.high_impact_player_flag == 0


def test_golden_team_rows(spark):
    players, stats = _golden_team(spark)
    team = F.team_aggregated_stats(F.player_derived_metrics(players, stats)).collect()[0]
    assert team.team_total_points == 93
    assert team.team_points_per_minute == pytest.approx(0.465)
    assert team.team_two_point_percentage == pytest.approx(0.3)
    assert team.avg_two_point_percentage == pytest.approx(0.375)
    roster = F.team_roster_composition(players).collect()[0]
    assert roster.player_count == 4 and roster.avg_height_inches == pytest.approx(79)
    assert roster.guard_ratio == 0.25 and roster.forward_ratio == 0.25 and roster.center_ratio == 0.25
    assert roster.upperclassman_ratio == 0.5 and roster.experience_score == 2.5


def test_pooled_conference_rate(spark):
    teams = spark.createDataFrame(
        [(1, "x", 5, "3-1", 3, 1, None), (2, "y", 5, "1-5", 1, 5, None), (3, "z", 6, "0-0", 0, 0, None)], TEAMS
    )
    rates = {r.conference_id: r.conference_win_percentage for r in F.conference_win_rate(teams).collect()}
    assert rates[5] == pytest.approx(0.4) and rates[6] is None
    shares = {r.team_id: r.win_percentage for r in F.team_win_percentage(teams).collect()}
    assert shares == {1: 0.75, 2: pytest.approx(1 / 6), 3: None}


def test_plan_prunes_columns_and_aggregates_partially(spark, sf_dir):
    plan = jobs.run_team_roster_composition(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    assert "hometown" not in plan and "created_at" not in plan
    assert "partial_count" in plan


def test_command_line_job(spark, sf_dir, tmp_path):
    from courtline.__main__ import jobs

    known = jobs()
    assert "team_training_dataset" in known and "request_rates_from_log" in known
    out = str(tmp_path / "out")
    known["conference_win_rate"](spark, sf_dir).write.parquet(out)
    assert spark.read.parquet(out).count() == jobs()["conference_win_rate"](spark, sf_dir).count()
