"""Snapshot store: publish whole tables so readers see the old or the new snapshot, never a mix.

Each table has a folder with its data and a log of commits. A commit is a small file that lists the data folders and the columns of
one snapshot; the file with the highest number is current. It appears by one rename that never replaces another file, so a
reader finds the snapshot before or after it, and of two writers one is told that the other was first. Folders are
named relative to the table's, so any application that can reach the store can read it, under whatever path.

A table may be kept in buckets by the hash of its key. A merge then rewrites the buckets that its changes fall into, and the new
commit names the old folders of all others. The session catalog's table of the same name follows each publish of a whole table, for use in SQL.
Old folders are left for a retention job; nothing here deletes data.
"""

from __future__ import annotations

import json
import time
import uuid
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtline.session import warehouse_dir

COMMITS = "commits"


class CommitConflict(Exception):
    """Another writer has published the table since it was read."""


@dataclass(frozen=True)
class Snapshot:
    """One commit: data folders by bucket (one bucket for a whole table), columns for readers, and the writer's notes."""

    version: int
    folders: dict[int, str]
    schema: T.StructType
    keys: list[str] = field(default_factory=list)
    buckets: int = 1
    notes: dict = field(default_factory=dict)

    def bucket(self) -> Column:
        """The bucket of a row with this table's key columns."""
        return F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int")


class SnapshotStore:
    """Catalog tables are addressed by qualified name, so a session's temporary views never shadow them."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = warehouse_dir(spark, root)

    def qualified(self, name: str) -> str:
        return f"spark_catalog.`{self.spark.catalog.currentDatabase()}`.`{name}`"

    def new_location(self, name: str) -> str:
        stamp = time.strftime("%Y%m%d%H%M%S", time.gmtime())
        return f"{self.root}/{name}/snapshot-{stamp}-{uuid.uuid4().hex[:12]}"

    def publish(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as the new snapshot of ``name`` and return the published rows."""
        location = self.new_location(name)
        df.write.mode("errorifexists").parquet(location)
        published = self.spark.read.parquet(location)
        self._commit(name, Snapshot(self._latest(name), {0: location.rsplit("/", 1)[1]}, published.schema))
        self.point(name, location)
        return published

    def publish_buckets(self, df: DataFrame, name: str, keys: list[str], buckets: int = 16, notes: dict | None = None) -> Snapshot:
        """Write ``df`` as the new snapshot of ``name``, in buckets by the hash of ``keys``.

        Columns whose name starts with an underscore are the writer's own: ``read`` leaves them out.
        """
        schema = T.StructType([f for f in df.schema.fields if not f.name.startswith("_")])
        start = Snapshot(self._latest(name), {}, schema, keys, buckets, notes or {})
        return self._write_buckets(df, name, start)

    def replace_buckets(self, df: DataFrame, name: str, snapshot: Snapshot, touched: list[int]) -> Snapshot:
        """Make ``df`` the content of the ``touched`` buckets; the others stay as they are in ``snapshot``.

        Fails with ``CommitConflict`` if ``snapshot`` is no longer the current one.
        """
        kept = {b: folder for b, folder in snapshot.folders.items() if b not in touched}
        start = Snapshot(snapshot.version, kept, snapshot.schema, snapshot.keys, snapshot.buckets, snapshot.notes)
        return self._write_buckets(df, name, start, exact=True)

    def _write_buckets(self, df: DataFrame, name: str, start: Snapshot, exact: bool = False) -> Snapshot:
        location = self.new_location(name)
        df.withColumn("_bucket", start.bucket()).hint("rebalance", "_bucket").write.partitionBy("_bucket").parquet(location)
        written = [child for child in self._names(location) if child.startswith("_bucket=")]
        folders = start.folders | {int(child.split("=")[1]): f"{location.rsplit('/', 1)[1]}/{child}" for child in written}
        return self._commit(name, Snapshot(start.version, folders, start.schema, start.keys, start.buckets, start.notes), exact)

    def current(self, name: str) -> Snapshot | None:
        """The current snapshot of ``name``, found in the store's files alone; None if it was never published."""
        version = self._latest(name)
        if not version:
            return None
        path = self._path(f"{self.root}/{name}/{COMMITS}/{version:012d}.json")
        stream = path.getFileSystem(self._conf()).open(path)
        try:
            found = json.loads(self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()
        folders = {int(bucket): folder for bucket, folder in found["folders"].items()}
        return Snapshot(version, folders, T.StructType.fromJson(found["schema"]), found["keys"], found["buckets"], found["notes"])

    def read(self, name: str) -> DataFrame:
        """The rows of the current snapshot."""
        snapshot = self.current(name)
        if snapshot is None:
            raise LookupError(f"{self.root} has no table {name}")
        return self.read_snapshot(name, snapshot)

    def read_snapshot(self, name: str, snapshot: Snapshot, buckets: list[int] | None = None, schema: T.StructType | None = None) -> DataFrame:
        """The rows of one snapshot, or of some of its buckets; ``schema`` may name the writer's own columns too."""
        folders = [f"{self.root}/{name}/{folder}" for b, folder in sorted(snapshot.folders.items()) if buckets is None or b in buckets]
        schema = schema or snapshot.schema
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def exists(self, name: str) -> bool:
        return self._latest(name) > 0

    def point(self, name: str, location: str) -> None:
        """Make catalog table ``name`` read ``location``. With other columns than before, its successor is made first."""
        spark, table = self.spark, self.qualified(name)
        if not spark.catalog.tableExists(table):
            spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{location}'")
        elif spark.table(table).schema.simpleString() == spark.read.parquet(location).schema.simpleString():
            spark.sql(f"ALTER TABLE {table} SET LOCATION '{location}'")
            spark.catalog.refreshTable(table)
        else:
            successor = self.qualified(f"{name}_{uuid.uuid4().hex[:12]}")
            spark.sql(f"CREATE TABLE {successor} USING parquet LOCATION '{location}'")
            spark.sql(f"DROP TABLE {table}")
            spark.sql(f"ALTER TABLE {successor} RENAME TO {table.removeprefix('spark_catalog.')}")

    def _commit(self, name: str, snapshot: Snapshot, exact: bool = False) -> Snapshot:
        """Make ``snapshot`` the successor of the version it carries, or of a later one unless ``exact``."""
        log, jvm = f"{self.root}/{name}/{COMMITS}", self.spark._jvm
        draft = self._path(f"{log}/.draft-{uuid.uuid4().hex}")
        stream = draft.getFileSystem(self._conf()).create(draft)
        content = {"folders": snapshot.folders, "schema": snapshot.schema.jsonValue(), "keys": snapshot.keys, "buckets": snapshot.buckets, "notes": snapshot.notes}
        stream.write(json.dumps(content).encode())
        stream.close()
        files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(draft.toUri(), self._conf())
        never_replace = self.spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 0)
        version = snapshot.version + 1
        while True:
            try:
                files.rename(draft, self._path(f"{log}/{version:012d}.json"), never_replace)
                return Snapshot(version, snapshot.folders, snapshot.schema, snapshot.keys, snapshot.buckets, snapshot.notes)
            except Py4JJavaError as error:
                if "FileAlreadyExistsException" not in error.java_exception.getClass().getName():
                    raise
                if exact:
                    raise CommitConflict(f"{name} has a version {version} already") from error
                version += 1

    def _latest(self, name: str) -> int:
        return max((int(child[:-5]) for child in self._names(f"{self.root}/{name}/{COMMITS}") if child[:-5].isdigit()), default=0)

    def _names(self, folder: str) -> list[str]:
        path = self._path(folder)
        files = path.getFileSystem(self._conf())
        return [status.getPath().getName() for status in files.listStatus(path)] if files.exists(path) else []

    def _path(self, path: str):
        return self.spark._jvm.org.apache.hadoop.fs.Path(path)

    def _conf(self):
        return self.spark._jsc.hadoopConfiguration()
