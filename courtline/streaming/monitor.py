"""Five-minute request rate, error rate and latency quantiles, kept current from the request log stream.

Windows are [start, start + 5 minutes) for every whole minute. The stream
emits changed windows each micro-batch (update mode); each batch's window rows
are stored in its own folder, and the current value of a window is its row
from the latest batch. Rows more than ``lateness`` behind the largest event
time seen may be dropped; redelivered request ids count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtline import tables
from courtline.operators.monitor import BUCKET_BOUNDS, WINDOW_SECONDS, bucket_counts, quantile_from_counts
from courtline.sources.parquet import stream_path
from courtline.streaming.batches import BATCH, BatchTable, run_available, stream_home

N_BUCKETS = len(BUCKET_BOUNDS)
UPDATES = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("request_count", T.LongType()),
        T.StructField("error_count", T.LongType()),
        *[T.StructField(f"b{i}", T.LongType()) for i in range(N_BUCKETS)],
    ]
)


def start_monitor_stream(spark: SparkSession, log_path: str, home: str, lateness: str = "12 hours", max_files_per_trigger: int | None = None):
    """Build the monitor stream writer; returns (writer, window updates table)."""
    reader = spark.readStream.schema(tables.REQUEST_LOG)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    log = reader.parquet(log_path).withWatermark("ts", lateness).dropDuplicatesWithinWatermark(["request_id"])
    windows = log.groupBy(F.window("ts", "5 minutes", "1 minute").alias("w")).agg(
        F.count(F.lit(1)).alias("request_count"), F.count_if("is_error").alias("error_count"), *bucket_counts(F.col("latency_seconds"))
    )
    updates = BatchTable(spark, f"{home}/window_updates", UPDATES)

    def sink(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), *UPDATES.fieldNames()[2:])
        updates.write(rows, batch_id)

    return windows.writeStream.outputMode("update").foreachBatch(sink), updates


def current_windows(updates: DataFrame) -> DataFrame:
    """Latest value of every window, with rates and interpolated p50 / p95 latency."""
    latest = updates.groupBy("window_start").agg(F.max_by(F.struct(*UPDATES.fieldNames()[1:]), BATCH).alias("v")).select("window_start", "v.*")
    counts = [F.col(f"b{i}") for i in range(N_BUCKETS)]
    return latest.select(
        "window_start",
        "window_end",
        "request_count",
        (F.col("request_count") / WINDOW_SECONDS).alias("request_rate"),
        (F.col("error_count") / WINDOW_SECONDS).alias("error_rate"),
        quantile_from_counts(0.5, counts).alias("p50_latency"),
        quantile_from_counts(0.95, counts).alias("p95_latency"),
    )


def run_stream_request_monitor(
    spark: SparkSession, source_dir: str, checkpoint_root: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Process the request log available now (resuming from the checkpoint) and return every window's value."""
    home = stream_home(spark, "stream_request_monitor", source_dir, checkpoint_root)
    writer, updates = start_monitor_stream(spark, stream_path(source_dir, "request_log"), home, max_files_per_trigger=max_files_per_trigger)
    run_available(writer, f"{home}/checkpoint")
    return current_windows(updates.read())
