"""Exact distributions of values within groups: percentiles and the distance between two distributions.

Both need running counts in order of value. A group's values are dealt to ranges of magnitude, ordered within each range, and
raised by the totals of the ranges below, so a group with a large share of all rows spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtline.functions.columns import nonzero_ratio, utc_day
from courtline.operators.monitor import distinct_requests
from courtline.session import task_count


def magnitude_range(value: Column) -> Column:
    """A whole number that never falls as ``value`` rises: some thousand ranges cover all finite doubles."""
    return (F.signum(value) * F.floor(F.log1p(F.abs(value) * 1000) * 16)).cast("int")


def running_by_value(rows: DataFrame, keys: list[str], value: str, measures: list[str], tasks: int) -> DataFrame:
    """Sum each measure over the group's rows up to each value, and add the group's ``<measure>_total``.

    ``rows`` may repeat a value; the result has one row per group ``keys`` and value. Rows go to one of ``tasks`` tasks by group
    and range, where they are counted, ordered and raised. Most values are rare, so counting them before that would only fill memory.
    """
    part = [*keys, "_range"]
    dealt = rows.withColumn("_range", magnitude_range(F.col(value))).repartition(tasks, *part)
    counted = dealt.groupBy(*part, value).agg(*[F.sum(m).alias(m) for m in measures])
    sums = counted.groupBy(*part).agg(*[F.sum(m).alias(m) for m in measures])
    below = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = sums.select(
        *part,
        *[F.coalesce(F.sum(m).over(below), F.lit(0)).alias(f"_{m}") for m in measures],
        *[F.sum(m).over(Window.partitionBy(*keys)).alias(f"{m}_total") for m in measures],
    )
    inside = Window.partitionBy(*part).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    running = counted.withColumns({m: F.sum(m).over(inside) for m in measures}).join(ranges, part)
    return running.select(*keys, value, *[(F.col(m) + F.col(f"_{m}")).alias(m) for m in measures], *[f"{m}_total" for m in measures])


def latency_by_instance(log: DataFrame, percents: tuple[int, ...] = (50, 95, 99)) -> DataFrame:
    """Per UTC day and instance: requests and exact latency percentiles, each an observed value at rank ceil(p n / 100)."""
    keys = ["day", "instance"]
    requests = distinct_requests(log, "instance", "ts", "latency_seconds").withColumn("day", utc_day("ts"))
    tasks = task_count(log.sparkSession, log.count())
    reached = lambda p: F.col("n") * 100 >= F.col("n_total") * p
    return (
        running_by_value(requests.withColumn("n", F.lit(1)), keys, "latency_seconds", ["n"], tasks)
        .groupBy(*keys)
        .agg(F.max("n_total").alias("request_count"), *[F.min(F.when(reached(p), F.col("latency_seconds"))).alias(f"p{p}") for p in percents])
    )


def _feature_values(rows: DataFrame, features: list[str], asked: int, learnt: int) -> DataFrame:
    """One row per day, feature and row, with the value and what it adds to the requests and to the training rows."""
    pairs = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features])
    return rows.select("day", F.inline(pairs), F.lit(asked).alias("asked"), F.lit(learnt).alias("learnt"))


def feature_drift(requests: DataFrame, training: DataFrame, features: list[str]) -> DataFrame:
    """Per UTC day of ``received_at`` and feature: the largest gap between the shares of requests and of training rows up to a value.

    Requests with a feature that isn't finite are left out. ``drift`` is NULL without training rows.
    """
    finite = F.forall(F.array(*features), lambda x: F.abs(x) < float("inf"))
    asked = requests.where(finite).withColumn("day", utc_day("received_at"))
    days = asked.select("day").distinct()
    both = _feature_values(asked, features, 1, 0).unionByName(_feature_values(training.crossJoin(days), features, 0, 1))
    rows = requests.count() + training.count() * days.count()
    keys = ["day", "feature"]
    gap = F.abs(nonzero_ratio("asked", "asked_total") - nonzero_ratio("learnt", "learnt_total"))
    tasks = task_count(requests.sparkSession, rows * len(features))
    return running_by_value(both, keys, "value", ["asked", "learnt"], tasks).groupBy(*keys).agg(
        F.max("asked_total").alias("request_count"), F.max("learnt_total").alias("training_count"), F.max(gap).alias("drift")
    )
