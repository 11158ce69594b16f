"""Monitoring jobs over the prediction request log and scraped metric samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtline import tables
from courtline.operators import distribution
from courtline.operators import monitor as M
from courtline.operators import requests as R
from courtline.plans.training import complete_training_rows
from courtline.session import write_through
from courtline.sources.parquet import read_table


def _log(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "request_log")


def _samples(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "metric_samples")


def run_request_counter_samples(spark: SparkSession, source_dir: str) -> DataFrame:
    return M.request_counter_samples(_log(spark, source_dir))


def run_latency_histogram_samples(spark: SparkSession, source_dir: str) -> DataFrame:
    return M.latency_histogram_samples(_log(spark, source_dir))


def run_request_rates_from_log(spark: SparkSession, source_dir: str) -> DataFrame:
    return M.request_rates_from_log(_log(spark, source_dir))


def run_latency_quantiles_from_log(spark: SparkSession, source_dir: str) -> DataFrame:
    return M.latency_quantiles_from_log(_log(spark, source_dir))


def run_request_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    return M.request_rate(_samples(spark, source_dir))


def run_error_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    return M.error_rate(_samples(spark, source_dir))


def run_latency_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return M.latency_quantiles(_samples(spark, source_dir))


def run_counter_reset_events(spark: SparkSession, source_dir: str) -> DataFrame:
    return M.counter_reset_events(_samples(spark, source_dir))


def run_approx_latency_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return M.approx_latency_percentiles(_log(spark, source_dir))


def run_model_traffic_by_version(spark: SparkSession, source_dir: str) -> DataFrame:
    return M.model_traffic_by_version(_log(spark, source_dir))


def run_score_request_latency_by_instance(spark: SparkSession, source_dir: str) -> DataFrame:
    return distribution.latency_by_instance(_log(spark, source_dir))


def run_score_feature_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far each day's scoring requests lie from the rows that the model is trained on, by feature."""
    accepted = R.accepted_requests(R.judge_requests(read_table(spark, source_dir, "score_requests")))
    learnt = complete_training_rows(spark, source_dir)
    # Both are read several times.
    accepted, learnt = write_through(accepted, "accepted-requests"), write_through(learnt, "training-rows")
    return distribution.feature_drift(accepted, learnt, tables.MODEL_FEATURES)
