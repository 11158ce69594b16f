"""Win and loss counts whose sum is beyond 32 bits are valid everywhere."""

import json
from datetime import datetime, timezone

from courtline import tables
from courtline.operators import features
from courtline.operators import integrity

MOST = 2**31 - 1
NOW = datetime(2027, 1, 1, tzinfo=timezone.utc)


def test_sums_of_large_records(spark, small_dir, tmp_path):
    teams = spark.createDataFrame([(1, "a", 1, "x", MOST, 1, NOW)], tables.TEAMS)
    assert features.team_win_percentage(teams).first()["win_percentage"] == MOST / 2**31
    empty = {name: spark.createDataFrame([], tables.SCHEMAS[name]) for name in ("players", "player_season_stats", "conferences")}
    assert integrity.check_rows({"teams": teams, **empty}).count() == 0
