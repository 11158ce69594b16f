"""Feature processes: read inputs by table name, run a feature job, publish the result as a whole snapshot.

``refresh_all`` runs the eight jobs in dependency order; each downstream job
reads what its upstream job published, and the four tables with declared
schemas are conformed (declared types, created_at) first.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtline import tables
from courtline.operators import features as feats
from courtline.sources.parquet import read_table
from courtline.sources.store import SnapshotStore

Reader = Callable[[str], DataFrame]
INT_MIN, INT_MAX = -(2**31), 2**31 - 1


def materialize(read: Reader, store: SnapshotStore, job: Callable[..., DataFrame], inputs: list[str], output: str) -> DataFrame:
    """Read ``inputs`` by name, apply ``job`` and publish its result as ``output``."""
    return store.publish(job(*[read(name) for name in inputs]), output)


def _source(spark: SparkSession, source_dir: str) -> Reader:
    def read(name: str) -> DataFrame:
        return read_table(spark, source_dir, name)

    return read


def run_publish_player_metrics_features(spark: SparkSession, source_dir: str, store_root: str | None = None) -> DataFrame:
    store = SnapshotStore(spark, store_root)
    return materialize(_source(spark, source_dir), store, feats.player_derived_metrics, ["players", "player_season_stats"], "player_derived_metrics_features")


def _team_stats_job(players: DataFrame, stats: DataFrame) -> DataFrame:
    return feats.team_aggregated_stats(feats.player_derived_metrics(players, stats))


def run_publish_team_aggregated_stats_features(spark: SparkSession, source_dir: str, store_root: str | None = None) -> DataFrame:
    store = SnapshotStore(spark, store_root)
    return materialize(_source(spark, source_dir), store, _team_stats_job, ["players", "player_season_stats"], "team_aggregated_stats_features")


def run_publish_roster_composition_features(spark: SparkSession, source_dir: str, store_root: str | None = None) -> DataFrame:
    store = SnapshotStore(spark, store_root)
    return materialize(_source(spark, source_dir), store, feats.team_roster_composition, ["players"], "team_roster_composition_features")


def run_publish_training_dataset_features(spark: SparkSession, source_dir: str, store_root: str | None = None) -> DataFrame:
    """Publish team stats and roster composition, then build the training table from the published tables."""
    store = SnapshotStore(spark, store_root)
    source = _source(spark, source_dir)
    team_stats = materialize(source, store, _team_stats_job, ["players", "player_season_stats"], "team_aggregated_stats_features")
    roster = materialize(source, store, feats.team_roster_composition, ["players"], "team_roster_composition_features")
    return store.publish(feats.team_training_dataset(team_stats, roster, source("teams")), tables.TRAINING_TABLE)


def checked_int(column: str, table: str) -> F.Column:
    """Narrow to int, failing the job (not wrapping) when a value does not fit."""
    c = F.col(column)
    return F.when(c.isNull() | c.between(INT_MIN, INT_MAX), c.cast("int")).otherwise(
        F.raise_error(F.concat(F.lit(f"{table}.{column} does not fit an int: "), c.cast("string")))
    ).cast("int")


def conform(df: DataFrame, table: str, now: datetime) -> DataFrame:
    """Cast rows to the declared columns of ``table`` and stamp created_at = now.

    Source tables keep a created_at they already carry; feature tables are
    always stamped with the publish time.
    """
    declared = tables.DECLARED_FEATURE_SCHEMAS.get(table) or tables.SCHEMAS[table]
    keep_created = table in tables.SCHEMAS and "created_at" in df.columns
    cols = []
    for field in declared.fields:
        if field.name == "created_at":
            stamp = F.lit(now).cast("timestamp")
            cols.append((F.coalesce(F.col("created_at").cast("timestamp"), stamp) if keep_created else stamp).alias("created_at"))
        elif field.name not in df.columns:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        elif isinstance(field.dataType, T.IntegerType):
            cols.append(checked_int(field.name, table).alias(field.name))
        else:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def create_declared_tables(store: SnapshotStore) -> None:
    """Create each declared feature table, empty, when the catalog lacks it."""
    for name, schema in tables.DECLARED_FEATURE_SCHEMAS.items():
        if not store.exists(name):
            store.publish(store.spark.createDataFrame([], schema), name)


DECLARED_JOBS: list[tuple[str, Callable[[DataFrame], DataFrame], str]] = [
    ("team_win_percentage_features", feats.team_win_percentage, "teams"),
    ("team_player_count_features", feats.team_player_count, "players"),
    ("conference_team_count_features", feats.conference_team_count, "teams"),
    ("conference_win_rate_features", feats.conference_win_rate, "teams"),
]


def _counts(spark: SparkSession, published: dict[str, DataFrame], parallelism: int = 4) -> DataFrame:
    """Row count of each published table (counted concurrently; Parquet counts read only file footers)."""
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        rows = list(pool.map(lambda item: (item[0], item[1].count()), published.items()))
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def run_conform_feature_tables(
    spark: SparkSession, source_dir: str, now: datetime | None = None, store_root: str | None = None
) -> DataFrame:
    """Create the four declared tables when absent, publish their conformed rows, report row counts."""
    now = now or datetime.now(timezone.utc)
    store = SnapshotStore(spark, store_root)
    create_declared_tables(store)
    source = _source(spark, source_dir)
    published = {name: store.publish(conform(job(source(src)), name, now), name) for name, job, src in DECLARED_JOBS}
    return _counts(spark, published)


def run_refresh_all_features(
    spark: SparkSession, source_dir: str, now: datetime | None = None, store_root: str | None = None, parallelism: int = 4
) -> DataFrame:
    """Run all eight feature jobs in dependency order and publish every table; report row counts.

    Jobs without a dependency between them are submitted from a small thread
    pool, so their Spark jobs share the cluster instead of queueing behind each
    other. Team stats read the published player metrics, and the training table
    reads the published team stats and roster tables.
    """
    now = now or datetime.now(timezone.utc)
    store = SnapshotStore(spark, store_root)
    create_declared_tables(store)
    source = _source(spark, source_dir)

    def metrics_then_team_stats() -> dict[str, DataFrame]:
        metrics = materialize(source, store, feats.player_derived_metrics, ["players", "player_season_stats"], "player_derived_metrics_features")
        team = store.publish(feats.team_aggregated_stats(store.read("player_derived_metrics_features")), "team_aggregated_stats_features")
        return {"player_derived_metrics_features": metrics, "team_aggregated_stats_features": team}

    def roster() -> dict[str, DataFrame]:
        return {"team_roster_composition_features": materialize(source, store, feats.team_roster_composition, ["players"], "team_roster_composition_features")}

    def declared(name: str, job: Callable[[DataFrame], DataFrame], src: str) -> Callable[[], dict[str, DataFrame]]:
        return lambda: {name: store.publish(conform(job(source(src)), name, now), name)}

    published: dict[str, DataFrame] = {}
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        upstream = [pool.submit(metrics_then_team_stats), pool.submit(roster)]
        others = [pool.submit(declared(name, job, src)) for name, job, src in DECLARED_JOBS]
        for f in upstream:
            published.update(f.result())
        training = pool.submit(
            lambda: store.publish(
                feats.team_training_dataset(store.read("team_aggregated_stats_features"), store.read("team_roster_composition_features"), source("teams")),
                tables.TRAINING_TABLE,
            )
        )
        for f in others:
            published.update(f.result())
        published[tables.TRAINING_TABLE] = training.result()
    order = ["player_derived_metrics_features", "team_aggregated_stats_features", "team_roster_composition_features", tables.TRAINING_TABLE]
    order += [name for name, _, _ in DECLARED_JOBS]
    return _counts(spark, {name: published[name] for name in order})
