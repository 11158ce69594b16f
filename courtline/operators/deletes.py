"""Deletes that follow the declared foreign-key actions: cascade from teams, restrict on conferences.

The id sets are DataFrames, never driver-side lists, so a delete of millions of
keys is a semi/anti join like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def cascade_from_teams(teams: DataFrame, players: DataFrame, stats: DataFrame, team_ids: DataFrame) -> dict[str, DataFrame]:
    """Rows removed by deleting ``team_ids`` (column ``id``): the teams, their players, those players' stats.

    Players are matched on team_id whether or not that team exists.
    """
    doomed = team_ids.select(F.col("id").alias("_tid")).filter(F.col("_tid").isNotNull()).distinct()
    gone_teams = teams.join(doomed, teams["id"] == doomed["_tid"], "left_semi")
    gone_players = players.join(doomed, players["team_id"] == doomed["_tid"], "left_semi")
    gone_player_ids = gone_players.select(F.col("id").alias("_pid"))
    gone_stats = stats.join(gone_player_ids, stats["player_id"] == gone_player_ids["_pid"], "left_semi")
    return {"teams": gone_teams, "players": gone_players, "player_season_stats": gone_stats}


def remaining(table: DataFrame, removed: DataFrame) -> DataFrame:
    """``table`` without the rows whose id is in ``removed``."""
    ids = removed.select(F.col("id").alias("_gone"))
    return table.join(ids, table["id"] == ids["_gone"], "left_anti")


def removed_rows(removed: dict[str, DataFrame]) -> DataFrame:
    parts = [df.select(F.lit(name).alias("table_name"), "id") for name, df in removed.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def restrict_conference_deletes(conferences: DataFrame, teams: DataFrame, conference_ids: DataFrame) -> DataFrame:
    """Per requested conference id (column ``id``): 'refused' with teams, else 'deleted' or 'absent'."""
    requested = conference_ids.select(F.col("id").alias("conference_id")).filter(F.col("conference_id").isNotNull()).distinct()
    team_counts = teams.groupBy("conference_id").agg(F.count(F.lit(1)).alias("team_count"))
    known = conferences.select(F.col("id").alias("conference_id")).distinct().withColumn("_known", F.lit(True))
    judged = requested.join(team_counts, "conference_id", "left").join(known, "conference_id", "left")
    team_count = F.coalesce(F.col("team_count"), F.lit(0).cast("bigint"))
    outcome = F.when(team_count > 0, "refused").when(F.col("_known"), "deleted").otherwise("absent")
    return judged.select("conference_id", outcome.alias("outcome"), team_count.alias("team_count"))
