"""Seeded synthetic season statistics: one plausible row per player.

Each uniform comes from an md5 of (seed, player id, column), so values are
reproducible, independent across players and columns, and need no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Ranges of the generated counters: (column, a, b) with value floor(a + b u) for
# minutes and attempts, least(attempts, floor(attempts (a + b u))) for makes and
# floor(minutes (a + b u)) for the per-minute counters.
MINUTES = ("minutes_played", 250, 850)
ATTEMPTS = [("two_point_attempts", 80, 220), ("three_point_attempts", 20, 180), ("free_throw_attempts", 25, 120)]
MAKES = [
    ("two_point_made", "two_point_attempts", 0.42, 0.20),
    ("three_point_made", "three_point_attempts", 0.28, 0.18),
    ("free_throw_made", "free_throw_attempts", 0.62, 0.25),
]
PER_MINUTE = [
    ("total_assists", 0.03, 0.07),
    ("offensive_rebounds", 0.015, 0.045),
    ("defensive_rebounds", 0.03, 0.07),
    ("steals", 0.008, 0.025),
    ("blocks", 0.005, 0.02),
    ("total_defensive_fouls", 0.015, 0.03),
    ("total_offensive_fouls", 0.003, 0.012),
    ("total_turnovers", 0.02, 0.05),
]
SEASON = 2026


def uniform(seed: int | float | str, key: Column, column: str) -> Column:
    """A uniform in [0, 1) from the first 8 hex digits of md5('<seed>:<key>:<column>')."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string"), F.lit(f":{column}")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(2.0**32)


def generate_season_stats(players: DataFrame, seed: int | float | str, season: int = SEASON) -> DataFrame:
    """One season row per distinct player id with counters in their documented ranges."""
    pid = F.col("player_id")

    def u(name: str) -> Column:
        return uniform(seed, pid, name)

    base = players.select(F.col("id").alias("player_id")).filter(pid.isNotNull()).distinct()
    name, a, b = MINUTES
    staged = base.select(
        "player_id",
        F.floor(F.lit(a) + F.lit(b) * u(name)).cast("int").alias(name),
        *[F.floor(F.lit(a) + F.lit(b) * u(n)).cast("int").alias(n) for n, a, b in ATTEMPTS],
    )
    makes = {
        made: F.least(F.col(att), F.floor(F.col(att) * (F.lit(a) + F.lit(b) * u(made))).cast("int")).alias(made)
        for made, att, a, b in MAKES
    }
    per_minute = {
        n: F.floor(F.col("minutes_played") * (F.lit(a) + F.lit(b) * u(n))).cast("int").alias(n) for n, a, b in PER_MINUTE
    }
    return staged.select(
        "player_id",
        F.lit(season).alias("season_year"),
        "minutes_played",
        "two_point_attempts",
        makes["two_point_made"],
        "three_point_attempts",
        makes["three_point_made"],
        "free_throw_attempts",
        makes["free_throw_made"],
        *per_minute.values(),
    )
