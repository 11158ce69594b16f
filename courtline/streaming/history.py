"""Keep the teams table current, and every version of each team's record, while change requests stream in.

A version's successor is the team's next valid change by arrival number. As rows may come in any order, the stream keeps the numbers
seen so far as state, by team and range of ``BLOCK`` numbers, which bounds the state of a team that changes all the time. A late change
then gives its own row and a new link for the version before it. Each micro-batch writes its new versions and links, its
rejects, and merges its last changes into the buckets of the teams table that they fall into.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime, timezone

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from courtline import tables
from courtline.operators import changes as C
from courtline.sources.merge import load_mergeable, merge_changes
from courtline.sources.parquet import read_tables, stream_path
from courtline.sources.store import SnapshotStore
from courtline.streaming.batches import BATCH, BatchTable, pinned, run_available, stream_home

#: Arrival numbers whose versions share one state.
BLOCK = 1 << 16
RECORD = ["conference_id", "regular_season_record", "regular_season_wins", "regular_season_losses"]
_LONG, _INT, _TEXT = T.LongType(), T.IntegerType(), T.StringType()
CHANGE = T.StructType([
    T.StructField("received_at", _LONG),
    T.StructField("body", _TEXT),
    T.StructField("rules", T.ArrayType(_TEXT)),
    T.StructField("team_name", _TEXT),
    T.StructField("conference_id", _LONG),
    T.StructField("regular_season_record", _TEXT),
    T.StructField("regular_season_wins", _INT),
    T.StructField("regular_season_losses", _INT),
])
_LINK = [T.StructField("next_seq", _LONG), T.StructField("is_new", T.BooleanType())]
#: What the stateful step returns: new changes, as JSON text that passes through pandas unchanged, and links of older versions without one.
LINKED = T.StructType([T.StructField("seq", _LONG), T.StructField("change", _TEXT), *_LINK, T.StructField("valid", T.BooleanType())])
_RECEIVED = T.StructField("received_at", T.TimestampType())
VERSIONS = T.StructType([T.StructField("seq", _LONG), _RECEIVED, *CHANGE.fields[3:], *_LINK])
REJECTS = T.StructType([T.StructField("seq", _LONG), _RECEIVED, *CHANGE.fields[1:3]])


def link_versions(known: np.ndarray, arrived: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All numbers in order, those whose successor is new or has changed, and these successors (-1 for none).

    ``known`` is in order; ``arrived`` holds none of it and no number twice.
    """
    numbers = np.union1d(known, arrived)
    at = np.searchsorted(numbers, arrived)
    changed = np.union1d(at, at[at > 0] - 1)
    return numbers, numbers[changed], np.append(numbers, -1)[changed + 1]


def _link(key: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    known = np.frombuffer(state.get[0], np.int64) if state.exists else np.zeros(0, np.int64)
    rows = pd.concat(parts).drop_duplicates("seq")
    rows = rows[~rows["seq"].isin(known)]
    if rows.empty:
        return
    numbers, changed, successors = link_versions(known, rows["seq"].to_numpy(np.int64))
    state.update((numbers.tobytes(),))
    valid = bool(key[0])
    change_of = dict(zip(rows["seq"], rows["change"], strict=True))
    links = pd.DataFrame({"seq": changed, "next_seq": pd.array(successors, "Int64")})
    links["next_seq"] = links["next_seq"].mask(links["next_seq"] == -1)
    links["change"], links["is_new"], links["valid"] = [change_of.get(seq) for seq in changed], links["seq"].isin(rows["seq"]), valid
    yield links[links["is_new"] | valid][LINKED.fieldNames()]


def start_history_stream(
    spark: SparkSession, changes_path: str, conferences: DataFrame, store: SnapshotStore, home: str, now: datetime, max_files_per_trigger: int | None = None
):
    """Build the stream writer; returns (writer, versions table, rejects table). The store must hold a mergeable teams table."""
    reader = spark.readStream.schema(tables.CHANGE_REQUESTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    judged = C.validate_endpoint(reader.parquet(changes_path).where(F.col("endpoint") == C.TEAMS), C.TEAMS, conferences)
    change = F.to_json(F.struct(F.unix_micros("received_at").alias("received_at"), *CHANGE.fieldNames()[1:])).alias("change")
    keys = [F.col("valid"), F.when(F.col("valid"), F.col("team_name")).otherwise("").alias("team"), F.floor(F.col("seq") / BLOCK).alias("block")]
    linked = judged.select("seq", change, *keys).groupBy("valid", "team", "block").applyInPandasWithState(
        _link, LINKED, "numbers binary", "append", GroupStateTimeout.NoTimeout
    )
    versions, rejects = BatchTable(spark, f"{home}/versions", VERSIONS), BatchTable(spark, f"{home}/rejects", REJECTS)

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.withColumn("change", F.from_json("change", CHANGE)).select("seq", "change.*", "next_seq", "is_new", "valid")
        batch = batch.withColumn("received_at", F.timestamp_micros("received_at")).persist()
        versions.write(batch.where("valid"), batch_id)
        rejects.write(batch.where("NOT valid"), batch_id)
        latest = F.max_by(F.struct(*RECORD), "seq").alias("last")
        changes = batch.where("valid AND is_new").groupBy("team_name").agg(latest, F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"))
        merge_changes(store, "teams", changes.select("team_name", "last.*", "first_seq", "last_seq"), RECORD, now)
        batch.unpersist()

    return linked.writeStream.outputMode("append").foreachBatch(sink), versions, rejects


def record_history(versions: DataFrame) -> DataFrame:
    """Every version with its newest link; the last of a block goes on to the first of the team's next block."""
    values = [c for c in VERSIONS.fieldNames() if c not in ("seq", "next_seq", "is_new")]
    found = versions.groupBy("seq").agg(F.max_by(F.struct(*values), "is_new").alias("v"), F.max_by(F.struct("next_seq"), BATCH).alias("link"))
    found = found.select("seq", "v.*", "link.next_seq", F.floor(F.col("seq") / BLOCK).alias("block"))
    blocks = found.groupBy("team_name", "block").agg(F.min("seq").alias("first"))
    following = blocks.select("team_name", "block", F.lead("first").over(Window.partitionBy("team_name").orderBy("block")).alias("following"))
    return found.join(following.where("following IS NOT NULL"), ["team_name", "block"], "left").select(
        "seq", "team_name", *RECORD, "received_at", F.coalesce("next_seq", "following").alias("next_seq")
    )


def run_stream_team_record_history(
    spark: SparkSession, source_dir: str, now: datetime | None = None, checkpoint_root: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Process every change request available now (resuming from the checkpoint) and return all versions of teams' records.

    The teams table is kept in the store under ``tables`` in the stream's folder.
    """
    home = stream_home(spark, "stream_team_record_history", source_dir, checkpoint_root)
    start = read_tables(spark, source_dir, "conferences", "teams")
    now = datetime.fromisoformat(pinned(spark, home, "now", (now or datetime.now(timezone.utc)).isoformat()))
    store = SnapshotStore(spark, f"{home}/tables")
    if not store.exists("teams"):
        load_mergeable(store, "teams", start["teams"], C.KEYS[C.TEAMS])
    writer, versions, _ = start_history_stream(spark, stream_path(source_dir, "change_requests"), start["conferences"], store, home, now, max_files_per_trigger)
    run_available(writer, f"{home}/checkpoint")
    return record_history(versions.read())
