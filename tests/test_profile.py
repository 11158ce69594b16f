import math
import os
import shutil
from datetime import datetime, timezone

from courtline import tables
from courtline.operators.profile import column_profile
from courtline.plans.profile import profile_published_features, run_profile_feature_store
from courtline.sources.store import SnapshotStore

NOW = datetime(2027, 1, 1, tzinfo=timezone.utc)


def test_profile_of_known_values(spark):
    rows = [(1, 2.0, "a", None), (None, math.nan, None, None), (-3, 4.5, "b", None)]
    df = spark.createDataFrame(rows, "n int, x double, s string, empty bigint")
    nothing = (None, None, None)
    assert [tuple(r)[1:] for r in column_profile(df, "t").collect()] == [
        ("n", 3, 1, -3.0, -1.0, 1.0), ("x", 3, 1, 2.0, 3.25, 4.5), ("s", 3, 1, *nothing), ("empty", 3, 3, *nothing),
    ]
    assert [tuple(r)[2:] for r in column_profile(df.limit(0), "t").collect()] == [(0, 0, *nothing)] * 4


def test_another_application_profiles_the_store(spark, sf_dir, tmp_path):
    """It sees a copy of the store only, under another path; publishing twice changes nothing."""
    first = sorted(run_profile_feature_store(spark, sf_dir, NOW, str(tmp_path / "store")).collect())
    run_profile_feature_store(spark, sf_dir, NOW, str(tmp_path / "store"))
    shutil.copytree(tmp_path / "store", tmp_path / "elsewhere")
    os.rename(tmp_path / "store", tmp_path / "gone")
    again = sorted(profile_published_features(spark.newSession(), str(tmp_path / "elsewhere")).collect())
    assert len(first) == len(again) and {r.table_name for r in again} == set(tables.FEATURE_TABLES)
    for a, b in zip(first, again):
        assert a[:4] == b[:4] and all(x == y or math.isclose(x, y, rel_tol=1e-12) for x, y in zip(a[4:], b[4:]))
    store = SnapshotStore(spark, str(tmp_path / "elsewhere"))
    players = next(r for r in again if (r.table_name, r.column_name) == ("team_player_count_features", "player_count"))
    counts = [r.player_count for r in store.read("team_player_count_features").collect()]
    assert (players.row_count, players.min_value, players.max_value) == (len(counts), min(counts), max(counts))
