import json
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from courtline import tables
from courtline.operators.generate import generate_season_stats

NOW = datetime(2027, 1, 1, tzinfo=timezone.utc)


def _changes(spark, rows):
    # Made-up change requests for the test: (seq, endpoint, body).
    data = [(seq, NOW, NOW, ep, body if isinstance(body, str) else json.dumps(body)) for seq, ep, body in rows]
    return spark.createDataFrame(data, tables.CHANGE_REQUESTS)


def _parents(spark):
    conferences = spark.createDataFrame([(1, "East", "E", NOW)], tables.CONFERENCES)
    teams = spark.createDataFrame([(10, "Owls", 1, "3-1", 3, 1, NOW)], tables.TEAMS)
    players = spark.createDataFrame([(100, "Ann", 10, "G", "FR", 70, None, NOW)], tables.PLAYERS)
    return {"conferences": conferences, "teams": teams, "players": players}


def test_generated_stats_obey_source_rules(spark, sf_dir):
    players = spark.read.parquet(f"{sf_dir}/players.parquet")
    gen = generate_season_stats(players, 0.42)
    c = F.col
    bad = gen.filter(
        (c("minutes_played") < 250) | (c("minutes_played") > 1099)
        | (c("two_point_made") > c("two_point_attempts")) | (c("three_point_made") > c("three_point_attempts"))
        | (c("free_throw_made") > c("free_throw_attempts")) | (c("total_assists") < 0)
    )
    assert bad.count() == 0
    assert gen.count() == players.select("id").distinct().count()
    same = generate_season_stats(players.repartition(7), 0.42)
    assert gen.exceptAll(same).count() == 0
    other = generate_season_stats(players, 7)
    assert gen.exceptAll(other).count() > 0
