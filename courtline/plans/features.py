"""Feature jobs over a folder of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtline.operators import features as F
from courtline.sources.parquet import read_table


def _player_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    return F.player_derived_metrics(read_table(spark, source_dir, "players"), read_table(spark, source_dir, "player_season_stats"))


def run_player_derived_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    return _player_metrics(spark, source_dir)


def run_team_aggregated_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    return F.team_aggregated_stats(_player_metrics(spark, source_dir))


def run_team_season_aggregated_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    return F.team_season_aggregated_stats(_player_metrics(spark, source_dir))


def run_team_season_win_model_inputs(spark: SparkSession, source_dir: str) -> DataFrame:
    return F.team_season_model_inputs(_player_metrics(spark, source_dir), read_table(spark, source_dir, "team_season_records"))


def run_team_roster_composition(spark: SparkSession, source_dir: str) -> DataFrame:
    return F.team_roster_composition(read_table(spark, source_dir, "players"))


def training_dataset(spark: SparkSession, source_dir: str) -> DataFrame:
    players = read_table(spark, source_dir, "players")
    stats = read_table(spark, source_dir, "player_season_stats")
    teams = read_table(spark, source_dir, "teams")
    return F.team_training_dataset(
        F.team_aggregated_stats(F.player_derived_metrics(players, stats)), F.team_roster_composition(players), teams
    )


def run_team_training_dataset(spark: SparkSession, source_dir: str) -> DataFrame:
    return training_dataset(spark, source_dir)


def run_team_win_percentage(spark: SparkSession, source_dir: str) -> DataFrame:
    return F.team_win_percentage(read_table(spark, source_dir, "teams"))


def run_team_player_count(spark: SparkSession, source_dir: str) -> DataFrame:
    return F.team_player_count(read_table(spark, source_dir, "players"))


def run_conference_team_count(spark: SparkSession, source_dir: str) -> DataFrame:
    return F.conference_team_count(read_table(spark, source_dir, "teams"))


def run_conference_win_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    return F.conference_win_rate(read_table(spark, source_dir, "teams"))


def run_training_feature_null_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return F.feature_null_counts(training_dataset(spark, source_dir))
