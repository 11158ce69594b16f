import os
import shutil

import pytest

from courtline.sources.store import CommitConflict, SnapshotStore


def rows(df):
    return sorted(map(tuple, df.collect()))


def test_snapshot_is_found_from_the_folder_alone(spark, tmp_path):
    """Another application may see the store under another path, and has no catalog entry."""
    store = SnapshotStore(spark, str(tmp_path / "here"))
    store.publish(spark.createDataFrame([(1, "old")], "id int, name string"), "kept_table")
    store.publish(spark.createDataFrame([(2, "new"), (3, None)], "id int, name string"), "kept_table")
    spark.sql("DROP TABLE kept_table")
    shutil.copytree(tmp_path / "here", tmp_path / "there")
    assert rows(SnapshotStore(spark.newSession(), str(tmp_path / "there")).read("kept_table").na.fill("")) == [(2, "new"), (3, "")]
    with pytest.raises(LookupError):
        store.read("never_published")


def test_other_columns_and_readers_of_the_old_snapshot(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path))
    store.publish(spark.createDataFrame([(1,)], "id int"), "changing_table")
    before = store.read("changing_table")
    store.publish(spark.createDataFrame([("x", 2.0)], "name string, size double"), "changing_table")
    assert rows(before) == [(1,)]
    assert rows(store.read("changing_table")) == rows(spark.table("changing_table")) == [("x", 2.0)]


def test_only_touched_buckets_are_written(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path))
    first = store.publish_buckets(spark.range(1000).selectExpr("id", "'a' AS v", "id AS _own"), "bucket_table", ["id"], 16)
    assert len(first.folders) == 16 and store.read("bucket_table").columns == ["id", "v"]
    touched = [spark.range(7, 8).select(first.bucket()).first()[0]]
    part = store.read_snapshot("bucket_table", first, touched)
    second = store.replace_buckets(part.where("id <> 7"), "bucket_table", first, touched)
    assert [b for b in first.folders if first.folders[b] != second.folders[b]] == touched
    assert rows(store.read("bucket_table").select("id")) == [(i,) for i in range(1000) if i != 7]
    with pytest.raises(CommitConflict):
        store.replace_buckets(part, "bucket_table", first, touched)
    emptied = store.replace_buckets(part.where("false"), "bucket_table", second, touched)
    assert touched[0] not in emptied.folders and len(os.listdir(tmp_path / "bucket_table" / "commits")) >= 3
