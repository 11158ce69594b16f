"""Feature jobs: player metrics, team aggregates, roster composition, training table and team/conference tables.

Every job is one declarative plan: a join or a single-pass grouped aggregate
followed by column expressions. Aggregations run partially on the map side, so a
team or conference holding a large share of the rows costs one partial row per
task, not a hot reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtline.functions.columns import flag, nonzero_ratio, ratio
from courtline.tables import MODEL_FEATURES, STAT_COUNTERS, TARGET

PLAYER_CARRIED = ["player_id", "player_name", "team_id", "position", "class_year", "height_inches", "season_year"]

# Per-player ratios that team aggregation averages, in output order.
PLAYER_RATIOS = [
    "two_point_percentage",
    "three_point_percentage",
    "free_throw_percentage",
    "field_goal_percentage",
    "assist_turnover_ratio",
    "three_point_attempt_rate",
    "points_per_minute",
    "rebounds_per_minute",
    "assists_per_minute",
    "steals_per_minute",
    "blocks_per_minute",
    "fouls_per_minute",
]

# Team sums: (output column, player metrics column), in output order.
TEAM_SUMS = [
    ("team_total_minutes_played", "minutes_played"),
    ("team_total_points", "total_points"),
    ("team_total_two_point_attempts", "two_point_attempts"),
    ("team_total_two_point_made", "two_point_made"),
    ("team_total_three_point_attempts", "three_point_attempts"),
    ("team_total_three_point_made", "three_point_made"),
    ("team_total_free_throw_attempts", "free_throw_attempts"),
    ("team_total_free_throw_made", "free_throw_made"),
    ("team_total_assists", "total_assists"),
    ("team_total_offensive_rebounds", "offensive_rebounds"),
    ("team_total_defensive_rebounds", "defensive_rebounds"),
    ("team_total_rebounds", "total_rebounds"),
    ("team_total_steals", "steals"),
    ("team_total_blocks", "blocks"),
    ("team_total_turnovers", "total_turnovers"),
    ("team_total_defensive_fouls", "total_defensive_fouls"),
    ("team_total_offensive_fouls", "total_offensive_fouls"),
    ("team_non_offensive_foul_turnovers", "non_offensive_foul_turnovers"),
    ("team_triple_double_candidate_count", "triple_double_candidate_flag"),
    ("team_high_impact_player_count", "high_impact_player_flag"),
]

TEAM_RATIOS = [
    "team_two_point_percentage",
    "team_three_point_percentage",
    "team_free_throw_percentage",
    "team_field_goal_percentage",
    "team_assist_turnover_ratio",
    "team_offensive_rebound_ratio",
    "team_defensive_rebound_ratio",
    "team_points_per_minute",
    "team_steals_per_minute",
    "team_blocks_per_minute",
    "team_fouls_per_minute",
    "team_three_point_attempt_rate",
]

ROSTER_COLUMNS = [
    "player_count",
    "avg_height_inches",
    "guard_count",
    "forward_count",
    "center_count",
    "freshman_count",
    "sophomore_count",
    "junior_count",
    "senior_count",
    "grad_count",
    "upperclassman_ratio",
    "experience_score",
    "guard_ratio",
    "forward_ratio",
    "center_ratio",
]

# Team totals copied into the training table, in its column order.
TRAINING_TOTALS = [
    "team_total_points",
    "team_total_assists",
    "team_total_rebounds",
    "team_total_offensive_rebounds",
    "team_total_defensive_rebounds",
    "team_total_turnovers",
    "team_total_steals",
    "team_total_blocks",
    "team_total_defensive_fouls",
    "team_total_offensive_fouls",
    "team_non_offensive_foul_turnovers",
    "team_triple_double_candidate_count",
    "team_high_impact_player_count",
]


def player_derived_metrics(players: DataFrame, stats: DataFrame) -> DataFrame:
    """One row per player-season: carried columns, totals, guarded ratios, per-game values and two flags.

    Players without stats and stats of unknown players drop out (inner join).
    """
    roster = players.select(
        F.col("id").alias("player_id"), "player_name", "team_id", "position", "class_year", "height_inches"
    )
    seasons = stats.select("player_id", "season_year", *STAT_COUNTERS)
    c = F.col
    base = roster.join(seasons, "player_id", "inner").select(
        *PLAYER_CARRIED,
        *STAT_COUNTERS,
        (2 * c("two_point_made") + 3 * c("three_point_made") + c("free_throw_made")).alias("total_points"),
        (c("offensive_rebounds") + c("defensive_rebounds")).alias("total_rebounds"),
        (c("two_point_attempts") + c("three_point_attempts")).alias("total_field_goal_attempts"),
        (c("two_point_made") + c("three_point_made")).alias("total_field_goals_made"),
        F.greatest(F.lit(1).cast("bigint"), F.floor(c("minutes_played") / 25)).alias("estimated_games_played"),
    )

    def per_minute(x):
        return ratio(x, "minutes_played")

    def per_game(x):
        return c(x) / c("estimated_games_played")

    derived = base.select(
        *PLAYER_CARRIED,
        *STAT_COUNTERS,
        "total_points",
        "total_rebounds",
        "total_field_goal_attempts",
        "total_field_goals_made",
        "estimated_games_played",
        ratio("two_point_made", "two_point_attempts").alias("two_point_percentage"),
        ratio("three_point_made", "three_point_attempts").alias("three_point_percentage"),
        ratio("free_throw_made", "free_throw_attempts").alias("free_throw_percentage"),
        ratio("total_field_goals_made", "total_field_goal_attempts").alias("field_goal_percentage"),
        ratio("total_assists", "total_turnovers").alias("assist_turnover_ratio"),
        F.greatest(F.lit(0), c("total_turnovers") - c("total_offensive_fouls")).alias("non_offensive_foul_turnovers"),
        ratio("three_point_attempts", "total_field_goal_attempts").alias("three_point_attempt_rate"),
        per_minute("total_points").alias("points_per_minute"),
        per_minute("total_rebounds").alias("rebounds_per_minute"),
        per_minute("total_assists").alias("assists_per_minute"),
        per_minute("steals").alias("steals_per_minute"),
        per_minute("blocks").alias("blocks_per_minute"),
        per_minute(c("total_defensive_fouls") + c("total_offensive_fouls")).alias("fouls_per_minute"),
        per_game("total_points").alias("points_per_estimated_game"),
        per_game("total_rebounds").alias("rebounds_per_estimated_game"),
        per_game("total_assists").alias("assists_per_estimated_game"),
    )
    return derived.select(
        "*",
        flag(
            (c("points_per_estimated_game") >= 10)
            & (c("rebounds_per_estimated_game") >= 10)
            & (c("assists_per_estimated_game") >= 10)
        ).alias("triple_double_candidate_flag"),
        flag(
            (c("points_per_minute") > 0.45) & (c("rebounds_per_minute") > 0.18) & (c("assists_per_minute") > 0.12)
        ).alias("high_impact_player_flag"),
    )


def _team_ratio_columns() -> list[Column]:
    c = F.col
    return [
        ratio("team_total_two_point_made", "team_total_two_point_attempts").alias("team_two_point_percentage"),
        ratio("team_total_three_point_made", "team_total_three_point_attempts").alias("team_three_point_percentage"),
        ratio("team_total_free_throw_made", "team_total_free_throw_attempts").alias("team_free_throw_percentage"),
        ratio(
            c("team_total_two_point_made") + c("team_total_three_point_made"),
            c("team_total_two_point_attempts") + c("team_total_three_point_attempts"),
        ).alias("team_field_goal_percentage"),
        ratio("team_total_assists", "team_total_turnovers").alias("team_assist_turnover_ratio"),
        ratio("team_total_offensive_rebounds", "team_total_rebounds").alias("team_offensive_rebound_ratio"),
        ratio("team_total_defensive_rebounds", "team_total_rebounds").alias("team_defensive_rebound_ratio"),
        ratio("team_total_points", "team_total_minutes_played").alias("team_points_per_minute"),
        ratio("team_total_steals", "team_total_minutes_played").alias("team_steals_per_minute"),
        ratio("team_total_blocks", "team_total_minutes_played").alias("team_blocks_per_minute"),
        ratio(
            c("team_total_defensive_fouls") + c("team_total_offensive_fouls"), "team_total_minutes_played"
        ).alias("team_fouls_per_minute"),
        ratio(
            "team_total_three_point_attempts",
            c("team_total_two_point_attempts") + c("team_total_three_point_attempts"),
        ).alias("team_three_point_attempt_rate"),
    ]


def _aggregate_player_metrics(player_metrics: DataFrame, keys: list[str]) -> DataFrame:
    sums = [F.sum(F.col(src).cast("bigint")).alias(out) for out, src in TEAM_SUMS]
    means = [F.avg(r).alias(f"avg_{r}") for r in PLAYER_RATIOS]
    grouped = player_metrics.groupBy(*keys).agg(*sums, *means)
    return grouped.select(
        *keys, *[out for out, _ in TEAM_SUMS], *[f"avg_{r}" for r in PLAYER_RATIOS], *_team_ratio_columns()
    )


def team_aggregated_stats(player_metrics: DataFrame) -> DataFrame:
    """Per team_id, all seasons pooled: 20 sums, 12 means of player ratios and 12 ratios of the sums."""
    return _aggregate_player_metrics(player_metrics, ["team_id"])


def team_season_aggregated_stats(player_metrics: DataFrame) -> DataFrame:
    """As team_aggregated_stats, but one row per (team_id, season_year)."""
    return _aggregate_player_metrics(player_metrics, ["team_id", "season_year"])


def team_roster_composition(players: DataFrame, keys: tuple[str, ...] = ("team_id",)) -> DataFrame:
    """Per team_id (or other ``keys``): roster size, mean height, exact-category counts, shares and experience score."""
    c = F.col
    counts = players.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("player_count"),
        F.avg("height_inches").alias("avg_height_inches"),
        F.count_if(c("position") == "G").alias("guard_count"),
        F.count_if(c("position") == "F").alias("forward_count"),
        F.count_if(c("position") == "C").alias("center_count"),
        F.count_if(c("class_year") == "FR").alias("freshman_count"),
        F.count_if(c("class_year") == "SO").alias("sophomore_count"),
        F.count_if(c("class_year") == "JR").alias("junior_count"),
        F.count_if(c("class_year") == "SR").alias("senior_count"),
        F.count_if(c("class_year") == "GR").alias("grad_count"),
    )
    return counts.select(
        *keys,
        *ROSTER_COLUMNS[:10],
        ratio(c("junior_count") + c("senior_count") + c("grad_count"), "player_count").alias("upperclassman_ratio"),
        ratio(
            c("freshman_count")
            + 2 * c("sophomore_count")
            + 3 * c("junior_count")
            + 4 * c("senior_count")
            + 5 * c("grad_count"),
            "player_count",
        ).alias("experience_score"),
        ratio("guard_count", "player_count").alias("guard_ratio"),
        ratio("forward_count", "player_count").alias("forward_ratio"),
        ratio("center_count", "player_count").alias("center_ratio"),
    )


def team_training_dataset(team_stats: DataFrame, roster: DataFrame, teams: DataFrame) -> DataFrame:
    """Labelled training table of teams present in the team stats, the roster composition and teams.

    Both feature inputs are already one row per team_id, so the joins are
    one-to-one; the join strategy is left to adaptive execution.
    """
    team_rows = teams.select(
        F.col("id").alias("team_id"), "team_name", "conference_id", F.col("regular_season_wins").alias(TARGET)
    )
    stats = team_stats.select("team_id", *TRAINING_TOTALS, *TEAM_RATIOS, *[f"avg_{r}" for r in PLAYER_RATIOS])
    joined = team_rows.join(roster, "team_id", "inner").join(stats, "team_id", "inner")
    return joined.select(
        "team_id",
        "team_name",
        "conference_id",
        *ROSTER_COLUMNS,
        *TRAINING_TOTALS,
        *TEAM_RATIOS,
        *[f"avg_{r}" for r in PLAYER_RATIOS],
        TARGET,
    )


def team_season_model_inputs(player_metrics: DataFrame, records: DataFrame) -> DataFrame:
    """Per team and season: the model features from that season's stats and players, and the team's wins in it.

    A player counts once in the roster of each season that has stats of theirs. The target is NULL without a record.
    """
    keys = ["team_id", "season_year"]
    rosters = player_metrics.select(*keys, "player_id", "position", "class_year", "height_inches").distinct()
    wins = records.select(*keys, F.col("regular_season_wins").alias(TARGET)).distinct()
    joined = team_season_aggregated_stats(player_metrics).join(team_roster_composition(rosters, tuple(keys)), keys).join(wins, keys, "left")
    return joined.select(*keys, *[F.col(f).cast("double").alias(f) for f in MODEL_FEATURES], TARGET)


def team_win_percentage(teams: DataFrame) -> DataFrame:
    """Per team: conference, wins, losses and wins / (wins + losses), NULL when no games."""
    c = F.col
    return teams.select(
        c("id").alias("team_id"),
        "team_name",
        "conference_id",
        "regular_season_wins",
        "regular_season_losses",
        nonzero_ratio("regular_season_wins", c("regular_season_wins").cast("bigint") + c("regular_season_losses")).alias(
            "win_percentage"
        ),
    )


def team_player_count(players: DataFrame) -> DataFrame:
    """Number of player rows per team_id that occurs in players."""
    return players.groupBy("team_id").agg(F.count(F.lit(1)).alias("player_count"))


def conference_team_count(teams: DataFrame) -> DataFrame:
    """Number of teams per conference_id that occurs in teams."""
    return teams.groupBy("conference_id").agg(F.count(F.lit(1)).alias("team_count"))


def conference_win_rate(teams: DataFrame) -> DataFrame:
    """Per conference: pooled wins, pooled losses and pooled wins / games (not a mean of team shares)."""
    c = F.col
    pooled = teams.groupBy("conference_id").agg(
        F.sum(c("regular_season_wins").cast("bigint")).alias("total_wins"),
        F.sum(c("regular_season_losses").cast("bigint")).alias("total_losses"),
    )
    return pooled.select(
        "conference_id",
        "total_wins",
        "total_losses",
        nonzero_ratio("total_wins", c("total_wins") + c("total_losses")).alias("conference_win_percentage"),
    )


def feature_null_counts(training: DataFrame) -> DataFrame:
    """Per model feature and the target: how many training rows miss it (NULL or NaN).

    One aggregate pass computes all seventeen counts; the result is unpivoted to
    one row per column.
    """
    columns = [*MODEL_FEATURES, TARGET]

    def missing(name: str) -> Column:
        v = F.col(name)
        return F.count_if(v.isNull() | F.isnan(v.cast("double")))

    counts = training.agg(F.count(F.lit(1)).alias("row_count"), *[missing(n).alias(f"m{i}") for i, n in enumerate(columns)])
    entries = F.array(
        *[
            F.struct(F.lit(n).alias("column_name"), F.lit(i + 1).alias("position"), F.col(f"m{i}").alias("missing_count"))
            for i, n in enumerate(columns)
        ]
    )
    return (
        counts.select("row_count", F.inline(entries))
        .select(
            "column_name",
            "position",
            "missing_count",
            "row_count",
            (F.col("missing_count") == F.col("row_count")).alias("all_missing"),
        )
    )
