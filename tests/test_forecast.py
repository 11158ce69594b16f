import math
from datetime import datetime, timezone
from courtline.sources.merge import load_mergeable, merge_changes
from courtline.sources.parquet import read_table
from courtline.sources.store import SnapshotStore

NOW = datetime(2027, 1, 1, tzinfo=timezone.utc)
VALUES = ["conference_id", "regular_season_record", "regular_season_wins", "regular_season_losses"]
CHANGE = "team_name string, conference_id bigint, regular_season_record string, regular_season_wins int, regular_season_losses int, first_seq bigint, last_seq bigint"


def test_one_change_rewrites_one_bucket(spark, sf_dir, tmp_path):
    teams = read_table(spark, sf_dir, "teams")
    store = SnapshotStore(spark, str(tmp_path))
    before = load_mergeable(store, "teams", teams, ["team_name"], spark.createDataFrame([(10**15,)], "id bigint"), buckets=8)
    name = teams.first()["team_name"]
    late, change = (spark.createDataFrame([(name, 7, "3-4", wins, 4, 20, seq)], CHANGE) for wins, seq in ((1, 19), (3, 20)))
    after = merge_changes(store, "teams", change, VALUES, NOW)
    assert sum(before.folders[b] != after.folders[b] for b in before.folders) == 1
    for again in (late, change):
        merge_changes(store, "teams", again, VALUES, NOW)
    changed = store.read("teams").exceptAll(teams).collect()
    assert [(r.team_name, r.regular_season_wins) for r in changed] == [(name, 3)] and store.read("teams").count() == teams.count()
    merge_changes(store, "teams", spark.createDataFrame([("Made-up Team", 7, "1-0", 1, 0, 5, 9)], CHANGE), VALUES, NOW)
    added = store.read("teams").where("team_name = 'Made-up Team'").first()
    assert (added.id, added.created_at) == (10**15 + 6, NOW.replace(tzinfo=None))
