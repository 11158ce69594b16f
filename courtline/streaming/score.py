"""Score requests as they arrive, with one model version loaded when the query starts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from courtline import tables
from courtline.operators import requests as R
from courtline.plans.scoring import score_requests
from courtline.sources.parquet import read_table, stream_path
from courtline.sources.registry import load_model
from courtline.streaming.batches import BatchTable, pinned, run_available, stream_home

PREDICTIONS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("model_name", T.StringType()),
        T.StructField("model_version", T.IntegerType()),
        T.StructField("predicted_regular_season_wins", T.DoubleType()),
    ]
)
REJECTS = T.StructType(
    [T.StructField("request_id", T.LongType()), T.StructField("received_at", T.TimestampType()), T.StructField("reasons", T.ArrayType(T.StringType()))]
)


def start_scoring_stream(
    spark: SparkSession,
    requests_path: str,
    versions: DataFrame,
    home: str,
    model_name: str = tables.MODEL_NAME,
    version: int | None = None,
    max_files_per_trigger: int | None = None,
):
    """Build the scoring stream writer; returns (writer, predictions table, rejects table).

    The first start chooses the model version (the newest, if none is given) and
    every restart keeps it. So a redelivered request gets the same prediction
    again, and reads return it once. No request is dropped for being late.
    """
    chosen = load_model(versions, model_name, version)
    model = load_model(versions, model_name, int(pinned(spark, home, "model_version", str(chosen.version))))
    reader = spark.readStream.schema(tables.SCORE_REQUESTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    judged = R.judge_requests(reader.parquet(requests_path), model.feature_columns, distinct=False)
    predictions = BatchTable(spark, f"{home}/predictions", PREDICTIONS, key="request_id")
    rejects = BatchTable(spark, f"{home}/rejects", REJECTS, key="request_id")

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.dropDuplicates(["request_id"]).persist()
        rejects.write(R.rejected_requests(batch), batch_id)
        predictions.write(score_requests(R.accepted_requests(batch, model.feature_columns), model), batch_id)
        batch.unpersist()

    return judged.writeStream.foreachBatch(sink), predictions, rejects


def run_stream_score_requests(
    spark: SparkSession, source_dir: str, checkpoint_root: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Process every scoring request available now (resuming from the checkpoint) and return all predictions."""
    home = stream_home(spark, "stream_score_requests", source_dir, checkpoint_root)
    versions = read_table(spark, source_dir, "model_versions")
    writer, predictions, _ = start_scoring_stream(
        spark, stream_path(source_dir, "score_requests"), versions, home, max_files_per_trigger=max_files_per_trigger
    )
    run_available(writer, f"{home}/checkpoint")
    return predictions.read().drop("batch_id")
