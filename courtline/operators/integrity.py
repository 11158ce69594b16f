"""Row rules, key uniqueness, references and name-to-id resolution over the source tables.

All checks are per-row expressions, grouped counts or anti/semi joins, so they
run in one pass per table and scale with the data. Lookups by name first reduce
the parent to one id per name, which keeps every lookup one-to-one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtline.functions.columns import rule_list
from courtline.tables import NATURAL_KEYS, NULLABLE, SCHEMAS, SHOT_KINDS, STAT_COUNTERS

SOURCE_TABLES = ["conferences", "teams", "players", "player_season_stats"]


def value_rules(table: str) -> list[tuple[str, Column]]:
    """Range rules of a source table; a rule whose inputs are NULL does not fire."""
    c = F.col
    if table == "teams":
        return [
            ("negative:regular_season_wins", c("regular_season_wins") < 0),
            ("negative:regular_season_losses", c("regular_season_losses") < 0),
            ("no_games", (c("regular_season_wins").cast("bigint") + c("regular_season_losses")) == 0),
        ]
    if table == "players":
        return [("height_not_positive", c("height_inches") <= 0)]
    if table == "player_season_stats":
        return [(f"negative:{n}", c(n) < 0) for n in STAT_COUNTERS] + [
            (f"made_gt_attempts:{kind}", c(made) > c(attempts)) for kind, made, attempts in SHOT_KINDS
        ]
    return []


def row_rules(table: str) -> Column:
    """Sorted names of every declared column rule the row breaks."""
    not_null = [
        (f"not_null:{name}", F.col(name).isNull())
        for name in SCHEMAS[table].fieldNames()
        if name not in NULLABLE.get(table, set())
    ]
    return rule_list(*not_null, *value_rules(table))


def check_rows(sources: dict[str, DataFrame]) -> DataFrame:
    """table_name, id and rules for every source row breaking at least one column rule."""
    parts = [
        sources[t].select(F.lit(t).alias("table_name"), F.col("id"), row_rules(t).alias("rules")).filter(F.size("rules") > 0)
        for t in SOURCE_TABLES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_unique(df: DataFrame, keys: list[str]) -> DataFrame:
    """Key values carried by more than one row, with the row count (one grouped count)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count")).filter(F.col("row_count") > 1)


def duplicate_source_keys(sources: dict[str, DataFrame]) -> DataFrame:
    """Primary (id) and natural keys of the source tables held by more than one row.

    One row per table, key name and repeated key value (rendered as text), with
    how many rows carry it.
    """
    parts = []
    for table in SOURCE_TABLES:
        for keys in (["id"], NATURAL_KEYS[table]):
            dup = check_unique(sources[table], keys)
            parts.append(
                dup.select(
                    F.lit(table).alias("table_name"),
                    F.lit(",".join(keys)).alias("key_columns"),
                    F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("NULL")) for k in keys]).alias("key_value"),
                    "row_count",
                )
            )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


FOREIGN_KEYS = [
    ("teams", "conference_id", "conferences"),
    ("players", "team_id", "teams"),
    ("player_season_stats", "player_id", "players"),
]


def orphan_rows(sources: dict[str, DataFrame]) -> DataFrame:
    """Child rows whose non-NULL parent reference matches no parent id (one anti join per key)."""
    parts = []
    for child, fk, parent in FOREIGN_KEYS:
        ids = sources[parent].select(F.col("id").alias(fk)).filter(F.col(fk).isNotNull())
        rows = sources[child].select("id", fk).filter(F.col(fk).isNotNull()).join(ids, fk, "left_anti")
        parts.append(rows.select(F.lit(child).alias("table_name"), "id", F.col(fk).alias("parent_id")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_keys(rows: DataFrame, keys: list[str], line: str = "line_no") -> DataFrame:
    """Keys carried by two or more distinct lines, with the line count and the first line."""
    return (
        rows.select(line, *keys)
        .distinct()
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("line_count"), F.min(line).alias("first_line_no"))
        .filter(F.col("line_count") >= 2)
    )


def duplicate_entry_keys(team_entries: DataFrame, roster_entries: DataFrame) -> DataFrame:
    teams = duplicate_keys(team_entries, ["team_name"]).select(
        F.lit("team_entries").alias("table_name"), "team_name", F.lit(None).cast("string").alias("player_name"), "line_count", "first_line_no"
    )
    roster = duplicate_keys(roster_entries, ["player_name", "team_name"]).select(
        F.lit("roster_entries").alias("table_name"), "team_name", "player_name", "line_count", "first_line_no"
    )
    return teams.unionByName(roster)


def id_by_name(parent: DataFrame, name_col: str, id_alias: str) -> DataFrame:
    """One id per exact name (the smallest when a name repeats), NULL names dropped."""
    return parent.filter(F.col(name_col).isNotNull()).groupBy(name_col).agg(F.min("id").alias(id_alias))


def resolve_keys(rows: DataFrame, parent: DataFrame, name_col: str, id_alias: str, parent_name_col: str | None = None) -> DataFrame:
    """Adds ``id_alias``: the parent id whose name equals ``name_col`` exactly, else NULL."""
    lookup = id_by_name(parent, parent_name_col or name_col, id_alias)
    if parent_name_col and parent_name_col != name_col:
        lookup = lookup.withColumnRenamed(parent_name_col, name_col)
    return rows.join(lookup, name_col, "left")


def resolve_conference_ids(team_entries: DataFrame, conferences: DataFrame) -> DataFrame:
    return resolve_keys(team_entries, conferences, "conference_name", "conference_id").select(
        "line_no", "team_name", "conference_name", "conference_id"
    )


def resolve_roster_team_ids(roster_entries: DataFrame, teams: DataFrame) -> DataFrame:
    lines = roster_entries.select("line_no", "player_name", "team_name").distinct()
    return resolve_keys(lines, teams, "team_name", "team_id").select("line_no", "player_name", "team_name", "team_id")


def new_roster_players(roster_entries: DataFrame, teams: DataFrame, players: DataFrame) -> DataFrame:
    """(player_name, team_id) pairs resolved lines carry that players lacks, with the first line."""
    resolved = resolve_roster_team_ids(roster_entries, teams).filter(F.col("team_id").isNotNull())
    pairs = resolved.groupBy("player_name", "team_id").agg(F.min("line_no").alias("line_no"))
    stored = players.select("player_name", "team_id")
    return pairs.join(stored, ["player_name", "team_id"], "left_anti")
