"""Merge changes into a bucketed table of the store, rewriting only the buckets that they fall into."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtline.sources.store import Snapshot, SnapshotStore

#: The arrival number of the last change that each row has taken; readers of the table don't see it.
APPLIED = "_last_seq"
FIRST_NEW_ID = "first_new_id"


def load_mergeable(store: SnapshotStore, name: str, table: DataFrame, keys: list[str], *references: DataFrame, buckets: int = 16) -> Snapshot:
    """Publish ``table`` in buckets, ready for merges. New rows get ids above all of its own and all in ``references``.

    ``references`` are one-column tables of ids that other tables hold, so no new row takes over rows that refer to a missing one.
    """
    highest = [df.agg(F.max(df.columns[0])).first()[0] or 0 for df in (table.select("id"), *references)]
    rows = table.withColumn(APPLIED, F.lit(None).cast("bigint"))
    return store.publish_buckets(rows, name, keys, buckets, {FIRST_NEW_ID: max(highest) + 1})


def merge_changes(store: SnapshotStore, name: str, changes: DataFrame, values: list[str], now: datetime) -> Snapshot:
    """Apply ``changes``, one row per key with its ``values``, first_seq and last_seq, to table ``name``.

    A row takes a change only if it has taken none with a higher last_seq, so changes may come late, and twice. Updated rows keep
    id and created_at; new ones get created_at = now and the first new id plus their first_seq, which is 0 or more.
    Buckets without a change keep their files.
    """
    snapshot = store.current(name)
    touched = [row[0] for row in changes.select(snapshot.bucket()).distinct().collect()]
    if not touched:
        return snapshot
    full = T.StructType([*snapshot.schema.fields, T.StructField(APPLIED, T.LongType())])
    stored = store.read_snapshot(name, snapshot, touched, full)
    incoming = changes.select(*snapshot.keys, *[F.col(v).alias(f"_new_{v}") for v in values], "first_seq", "last_seq")
    newer = F.col("last_seq").isNotNull() & (F.col(APPLIED).isNull() | (F.col("last_seq") > F.col(APPLIED)))
    columns = []
    for field in snapshot.schema.fields:
        column = F.col(field.name)
        if field.name == "id":
            column = F.coalesce(column, F.lit(snapshot.notes[FIRST_NEW_ID]) + F.col("first_seq"))
        elif field.name == "created_at":
            column = F.coalesce(column, F.lit(now).cast("timestamp"))
        elif field.name in values:
            column = F.when(newer, F.col(f"_new_{field.name}")).otherwise(column)
        columns.append(column.cast(field.dataType).alias(field.name))
    merged = stored.join(incoming, snapshot.keys, "full_outer").select(*columns, F.greatest(APPLIED, "last_seq").alias(APPLIED))
    return store.replace_buckets(merged, name, snapshot, touched)
