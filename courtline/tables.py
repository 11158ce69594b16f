"""Declared schemas, keys and model constants of the basketball tables."""

from __future__ import annotations

from pyspark.sql import types as T

L, I, S, D, TS = T.LongType(), T.IntegerType(), T.StringType(), T.DoubleType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# The fifteen per-season counters of player_season_stats, in table order.
STAT_COUNTERS = [
    "minutes_played",
    "two_point_attempts",
    "two_point_made",
    "three_point_attempts",
    "three_point_made",
    "free_throw_attempts",
    "free_throw_made",
    "total_assists",
    "offensive_rebounds",
    "defensive_rebounds",
    "steals",
    "blocks",
    "total_defensive_fouls",
    "total_offensive_fouls",
    "total_turnovers",
]

# Shot kinds whose made count may not exceed attempts: (rule suffix, made, attempts).
SHOT_KINDS = [
    ("two_point", "two_point_made", "two_point_attempts"),
    ("three_point", "three_point_made", "three_point_attempts"),
    ("free_throw", "free_throw_made", "free_throw_attempts"),
]

CONFERENCES = _schema(("id", L), ("conference_name", S), ("short_name", S), ("created_at", TS))
TEAMS = _schema(
    ("id", L),
    ("team_name", S),
    ("conference_id", L),
    ("regular_season_record", S),
    ("regular_season_wins", I),
    ("regular_season_losses", I),
    ("created_at", TS),
)
PLAYERS = _schema(
    ("id", L),
    ("player_name", S),
    ("team_id", L),
    ("position", S),
    ("class_year", S),
    ("height_inches", I),
    ("hometown", S),
    ("created_at", TS),
)
PLAYER_SEASON_STATS = _schema(
    ("id", L), ("player_id", L), ("season_year", I), *[(c, I) for c in STAT_COUNTERS], ("created_at", TS)
)
TEAM_SEASON_RECORDS = _schema(("team_id", L), ("season_year", I), ("regular_season_wins", I), ("regular_season_losses", I))
TEAM_ENTRIES = _schema(
    ("line_no", L),
    ("team_name", S),
    ("conference_name", S),
    ("regular_season_record", S),
    ("regular_season_wins", I),
    ("regular_season_losses", I),
)
ROSTER_ENTRIES = _schema(("line_no", L), ("player_name", S), ("team_name", S))
CHANGE_REQUESTS = _schema(("seq", L), ("received_at", TS), ("sent_at", TS), ("endpoint", S), ("body", S))
SCORE_REQUESTS = _schema(("request_id", L), ("received_at", TS), ("body", S))
REQUEST_LOG = _schema(
    ("request_id", L),
    ("ts", TS),
    ("model_name", S),
    ("model_version", L),
    ("instance", S),
    ("status_code", I),
    ("is_error", T.BooleanType()),
    ("latency_seconds", D),
)
METRIC_SAMPLES = _schema(
    ("scraped_at", TS), ("job", S), ("instance", S), ("metric", S), ("le", S), ("value", D)
)
MODEL_VERSIONS = _schema(
    ("model_name", S),
    ("version", I),
    ("model_type", S),
    ("feature_table_name", S),
    ("feature_columns", T.ArrayType(S)),
    ("target_column", S),
    ("coefficients", T.ArrayType(D)),
    ("intercept", D),
    ("train_row_count", L),
    ("test_row_count", L),
    ("metrics", _schema(("mae", D), ("rmse", D), ("r2", D))),
    ("registered_at", TS),
)

SCHEMAS: dict[str, T.StructType] = {
    "conferences": CONFERENCES,
    "teams": TEAMS,
    "players": PLAYERS,
    "player_season_stats": PLAYER_SEASON_STATS,
    "team_season_records": TEAM_SEASON_RECORDS,
    "team_entries": TEAM_ENTRIES,
    "roster_entries": ROSTER_ENTRIES,
    "change_requests": CHANGE_REQUESTS,
    "score_requests": SCORE_REQUESTS,
    "request_log": REQUEST_LOG,
    "metric_samples": METRIC_SAMPLES,
    "model_versions": MODEL_VERSIONS,
}

# Natural keys of the four source tables.
NATURAL_KEYS = {
    "conferences": ["conference_name"],
    "teams": ["team_name"],
    "players": ["player_name", "team_id"],
    "player_season_stats": ["player_id", "season_year"],
}

# Columns that may hold NULL; every other source column is declared NOT NULL.
NULLABLE = {"players": {"position", "class_year", "height_inches", "hometown"}}

# Model inputs, in model order, and the label.
MODEL_NAME = "team_regular_season_win_count_linear_regression"
MODEL_FEATURES = [
    "team_points_per_minute",
    "team_two_point_percentage",
    "team_three_point_percentage",
    "team_free_throw_percentage",
    "team_assist_turnover_ratio",
    "team_non_offensive_foul_turnovers",
    "team_total_rebounds",
    "team_offensive_rebound_ratio",
    "team_steals_per_minute",
    "team_blocks_per_minute",
    "team_three_point_attempt_rate",
    "player_count",
    "avg_height_inches",
    "upperclassman_ratio",
    "experience_score",
    "team_high_impact_player_count",
]
TARGET = "target_regular_season_wins"
TRAINING_TABLE = "team_training_dataset_features"

# Feature tables published by the feature processes.
FEATURE_TABLES = [
    "player_derived_metrics_features",
    "team_aggregated_stats_features",
    "team_roster_composition_features",
    "team_training_dataset_features",
    "team_win_percentage_features",
    "team_player_count_features",
    "conference_team_count_features",
    "conference_win_rate_features",
]

# Declared column types of the four feature tables that carry a DDL; each also
# ends with created_at.
DECLARED_FEATURE_SCHEMAS = {
    "team_win_percentage_features": _schema(
        ("team_id", L),
        ("team_name", S),
        ("conference_id", L),
        ("regular_season_wins", I),
        ("regular_season_losses", I),
        ("win_percentage", D),
        ("created_at", TS),
    ),
    "team_player_count_features": _schema(("team_id", L), ("player_count", I), ("created_at", TS)),
    "conference_team_count_features": _schema(("conference_id", L), ("team_count", I), ("created_at", TS)),
    "conference_win_rate_features": _schema(
        ("conference_id", L),
        ("total_wins", I),
        ("total_losses", I),
        ("conference_win_percentage", D),
        ("created_at", TS),
    ),
}
