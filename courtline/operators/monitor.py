"""Request monitoring: cumulative counters, latency histograms, windowed rates and quantiles.

Trailing five-minute windows evaluated every minute are computed without a
time-ordered pass over whole series: each row is assigned to the (at most
five) evaluation minutes whose window holds it, and rows are then grouped by
(series, minute). A window's samples form a small bounded array, so one busy
instance spreads over as many tasks as it has minutes. Request-log inputs are
aggregated per minute before any such expansion.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtline.functions.columns import DAY_US, MINUTE_US, epoch_micros, minute_at_or_after, utc_day
from courtline.session import task_count

WINDOW_SECONDS = 300
WINDOW_MINUTES = WINDOW_SECONDS // 60

# Default latency bucket bounds of the scoring service (seconds); the last bucket
# is unbounded. Scraped samples label each bucket as ``bucket_label`` renders it.
BUCKET_BOUNDS = [0.005, 0.01, 0.025, 0.05, 0.075, 0.1, 0.25, 0.5, 0.75, 1.0, 2.5, 5.0, 7.5, 10.0, float("inf")]

REQUESTS_METRIC = "team_win_prediction_requests_total"
ERRORS_METRIC = "team_win_prediction_errors_total"
BUCKET_METRIC = "team_win_prediction_request_latency_seconds_bucket"

QUANTILES = [0.5, 0.95]


def distinct_requests(log: DataFrame, *columns: str) -> DataFrame:
    """One row per request_id with ``columns``. Repeated ids are exact copies, so a hash distinct
    over just the needed columns removes them.

    Copies are rare, so looking for them before the shuffle would only fill memory with nearly every
    row of a file. Rows are dealt out by id first, to more tasks for a longer log.
    """
    tasks = task_count(log.sparkSession, log.count())
    return log.select("request_id", *columns).repartition(tasks, "request_id").distinct()


def bucket_label(bound: float) -> str:
    """The ``le`` label of a bucket bound, as scraped samples carry it ('0.005', '1.0', '+Inf')."""
    return "+Inf" if bound == float("inf") else repr(float(bound))


def bucket_counts(latency: Column, bounds: list[float] = BUCKET_BOUNDS) -> list[Column]:
    """One count per bucket of rows with latency <= bound (all rows for the unbounded bucket)."""
    return [
        (F.count(F.lit(1)) if b == float("inf") else F.count_if(latency <= F.lit(b))).alias(f"b{i}")
        for i, b in enumerate(bounds)
    ]


def step_after(ts: str, step_us: int) -> Column:
    """The first multiple of ``step_us`` (epoch microseconds) strictly after ``ts``."""
    return (F.floor(epoch_micros(ts) / step_us) + 1) * step_us


def _per_step(log: DataFrame, column: str, step_us: int, *measures: Column) -> DataFrame:
    """``measures`` of the distinct requests, by ``series`` (the instance and day) and by the step (``m``) that ends after them.

    The requests of one day of an instance go to one task, and a longer log to more tasks. As a struct, ``series``
    joins with itself also where the instance is null.
    """
    m = step_after("ts", step_us)
    series = F.struct("instance", F.floor(m / DAY_US).alias("day")).alias("series")
    # Steps with many measures take more memory.
    tasks = task_count(log.sparkSession, log.count() * (8 + len(measures)), 5_000_000)
    requests = distinct_requests(log, "instance", "ts", column).select(series, m.alias("m"), column)
    return requests.repartition(tasks, "series").groupBy("series", "m").agg(*measures)


def _running(per_step: DataFrame, measures: list[str], step_us: int = MINUTE_US) -> DataFrame:
    """Cumulative sums of ``measures`` at every step of each instance, idle steps included.

    Running totals are computed over the active steps of a day and added to
    those of the days before it, which come from a table of one row per instance
    and day, so no window spans a whole series. Each active step then fills the
    idle steps up to the next active one with a local explode, so idle steps are
    never shuffled or sorted.
    """
    days = per_step.groupBy("series").agg(F.min("m").alias("first"), *[F.sum(m).alias(m) for m in measures])
    by_day = Window.partitionBy("series.instance").orderBy("series.day")
    before = by_day.rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select("series", F.lead("first").over(by_day).alias("_later"), *[F.sum(m).over(before).alias(f"_{m}") for m in measures])
    in_day = Window.partitionBy("series").orderBy("m")
    upto = in_day.rowsBetween(Window.unboundedPreceding, 0)
    running = per_step.select("series", "m", F.lead("m").over(in_day).alias("_next"), *[F.sum(m).over(upto).alias(m) for m in measures])
    totals = [(F.col(m) + F.coalesce(f"_{m}", F.lit(0))).alias(m) for m in measures]
    last_filled = F.coalesce(F.coalesce("_next", "_later") - step_us, F.col("m"))
    return running.join(carried, "series").select("series.instance", F.explode(F.sequence("m", last_filled, F.lit(step_us))).alias("m"), *totals)


def request_counter_samples(log: DataFrame, step_us: int = MINUTE_US) -> DataFrame:
    """Per instance and sample time t (every step, idle steps included): requests and errors with ts < t."""
    per_step = _per_step(log, "is_error", step_us, F.count(F.lit(1)).alias("requests_total"), F.count_if("is_error").alias("errors_total"))
    out = _running(per_step, ["requests_total", "errors_total"], step_us)
    return out.select("instance", F.timestamp_micros("m").alias("sample_ts"), "requests_total", "errors_total")


def latency_histogram_samples(log: DataFrame, step_us: int = MINUTE_US, bounds: list[float] = BUCKET_BOUNDS) -> DataFrame:
    """Per instance, sample time t and bucket: cumulative count with latency <= bound, and latency sum.

    ``bounds`` are increasing and end with infinity (the unbounded bucket).
    """
    buckets = [f"b{i}" for i in range(len(bounds))]
    counts = bucket_counts(F.col("latency_seconds"), bounds)
    per_step = _per_step(log, "latency_seconds", step_us, *counts, F.sum("latency_seconds").alias("latency_sum"))
    out = _running(per_step, [*buckets, "latency_sum"], step_us)
    labels = [bucket_label(b) for b in bounds]
    rows = F.array(*[F.struct(F.lit(label).alias("le"), F.col(b).alias("bucket_count")) for label, b in zip(labels, buckets)])
    return out.select(
        "instance", F.timestamp_micros("m").alias("sample_ts"), F.inline(rows), "latency_sum"
    ).select("instance", "sample_ts", "le", "bucket_count", "latency_sum")


def _trailing_minutes(first_minute: Column, minutes: int = WINDOW_MINUTES) -> Column:
    """The evaluation minutes whose window (t - span, t] holds a row, given the row's first minute at or after it."""
    return F.explode(F.sequence(first_minute, first_minute + (minutes - 1) * MINUTE_US, F.lit(MINUTE_US)))


def request_rates_from_log(log: DataFrame, window_minutes: int = WINDOW_MINUTES) -> DataFrame:
    """Exact per-instance request and error counts and rates over (t - span, t], every minute."""
    span = window_minutes * 60
    per_minute = (
        distinct_requests(log, "instance", "ts", "is_error")
        .groupBy("instance", minute_at_or_after("ts").alias("m"))
        .agg(F.count(F.lit(1)).alias("n"), F.count_if("is_error").alias("e"))
    )
    windows = (
        per_minute.select("instance", _trailing_minutes(F.col("m"), window_minutes).alias("t"), "n", "e")
        .groupBy("instance", "t")
        .agg(F.sum("n").alias("request_count"), F.sum("e").alias("error_count"))
    )
    return windows.select(
        "instance",
        F.timestamp_micros("t").alias("eval_ts"),
        "request_count",
        "error_count",
        (F.col("request_count") / span).alias("request_rate"),
        (F.col("error_count") / span).alias("error_rate"),
    )


def histogram_quantile(q: float, buckets: Column) -> Column:
    """Quantile interpolated from an array of (bound, value) structs sorted by bound, values cumulative.

    rank = q x the last (unbounded) value; the first bucket reaching rank is
    interpolated linearly from the previous bound (0 before the first); the
    unbounded bucket yields the highest finite bound. NULL when the unbounded
    bucket is missing or 0.
    """
    last = F.element_at(buckets, -1)
    total = last["value"]
    rank = F.lit(q) * total
    i = F.array_position(F.transform(buckets, lambda b: b["value"] >= rank), True).cast("int")
    cur = F.element_at(buckets, i)
    prev = F.element_at(buckets, F.greatest(i - 1, F.lit(1)))
    lower = F.when(i == 1, F.lit(0.0)).otherwise(prev["bound"])
    below = F.when(i == 1, F.lit(0.0)).otherwise(prev["value"])
    inside = lower + (cur["bound"] - lower) * (rank - below) / (cur["value"] - below)
    top_bucket = i == F.size(buckets)
    finite_top = F.when(F.size(buckets) >= 2, F.element_at(buckets, -2)["bound"])
    unbounded = last["bound"] == F.lit(float("inf"))
    valid = unbounded & total.isNotNull() & (total > 0)
    return F.when(valid, F.when(top_bucket, finite_top).otherwise(inside))


def quantile_from_counts(q: float, counts: list[Column], bounds: list[float] = BUCKET_BOUNDS) -> Column:
    """As ``histogram_quantile`` for a fixed bucket set given as cumulative count columns.

    A CASE chain over the buckets in bound order, so the whole computation stays
    in generated code (no array functions).
    """
    total = counts[-1].cast("double")
    rank = F.lit(q) * total
    expr = None
    for i, (bound, count) in enumerate(zip(bounds, counts)):
        if i == len(bounds) - 1:
            value = F.lit(bounds[-2])
        else:
            lower = F.lit(0.0) if i == 0 else F.lit(bounds[i - 1])
            below = F.lit(0.0) if i == 0 else counts[i - 1].cast("double")
            value = lower + (F.lit(bound) - lower) * (rank - below) / (count.cast("double") - below)
        expr = F.when(count >= rank, value) if expr is None else expr.when(count >= rank, value)
    return F.when(total > 0, expr)


def quantile_rows(buckets: Column, quantiles: list[float] = QUANTILES) -> Column:
    """(quantile, latency_seconds) structs for the requested quantiles."""
    return F.array(*[F.struct(F.lit(q).alias("quantile"), histogram_quantile(q, buckets).alias("latency_seconds")) for q in quantiles])


def latency_quantiles_from_log(
    log: DataFrame, window_minutes: int = WINDOW_MINUTES, quantiles: list[float] = QUANTILES, bounds: list[float] = BUCKET_BOUNDS
) -> DataFrame:
    """Latency quantiles (p50, p95 by default) over (t - span, t] for every minute t, from bucket counts over all instances."""
    n = len(bounds)
    per_minute = distinct_requests(log, "ts", "latency_seconds").groupBy(minute_at_or_after("ts").alias("m")).agg(
        *bucket_counts(F.col("latency_seconds"), bounds)
    )
    windows = (
        per_minute.select(_trailing_minutes(F.col("m"), window_minutes).alias("t"), *[f"b{i}" for i in range(n)])
        .groupBy("t")
        .agg(*[F.sum(f"b{i}").alias(f"b{i}") for i in range(n)])
    )
    counts = [F.col(f"b{i}") for i in range(n)]
    rows = F.array(*[F.struct(F.lit(q).alias("quantile"), quantile_from_counts(q, counts, bounds).alias("latency_seconds")) for q in quantiles])
    return windows.select(F.timestamp_micros("t").alias("eval_ts"), F.inline(rows))


def distinct_samples(samples: DataFrame) -> DataFrame:
    """Scraped samples with exact repeats removed (same series and scrape time are copies)."""
    return samples.select("instance", "metric", "le", "scraped_at", "value").distinct()


def windowed_increase(samples: DataFrame, keys: list[str], window_minutes: int = WINDOW_MINUTES) -> DataFrame:
    """Per series ``keys`` and whole minute t: extrapolated counter increase over (t - span, t].

    Columns: keys, t (epoch micros), sample_count, increase and rate (per
    second). A counter drop counts as a restart from zero. Windows with fewer
    than two samples give no row.
    """
    span = window_minutes * 60
    points = samples.select(*keys, epoch_micros("scraped_at").alias("us"), F.col("value"))
    grouped = (
        points.select(
            *keys, _trailing_minutes(F.ceil(F.col("us") / MINUTE_US) * MINUTE_US, window_minutes).alias("t"), F.struct("us", "value").alias("p")
        )
        .groupBy(*keys, "t")
        .agg(F.array_sort(F.collect_list("p")).alias("pts"))
        .filter(F.size("pts") >= 2)
    )
    pts = F.col("pts")

    def step(acc, i):
        cur = F.element_at(pts, i)["value"]
        prev = F.element_at(pts, i - 1)["value"]
        return acc + F.when(cur >= prev, cur - prev).otherwise(cur)

    n = F.size(pts)
    increase = F.aggregate(F.sequence(F.lit(2), n), F.lit(0.0), step)
    first_us = F.element_at(pts, 1)["us"]
    last_us = F.element_at(pts, -1)["us"]
    first_value = F.element_at(pts, 1)["value"]
    staged = grouped.select(
        *keys,
        "t",
        n.cast("bigint").alias("sample_count"),
        increase.alias("increase"),
        ((last_us - first_us) / 1e6).alias("d"),
        ((first_us - (F.col("t") - span * 1_000_000)) / 1e6).alias("s0"),
        ((F.col("t") - last_us) / 1e6).alias("e"),
        first_value.alias("v0"),
    )
    c = F.col
    gap = c("d") / (c("sample_count") - 1)
    to_zero = c("d") * c("v0") / c("increase")
    start = F.when((c("increase") > 0) & (c("v0") >= 0), F.least(c("s0"), to_zero)).otherwise(c("s0"))
    extended = (
        c("d")
        + F.when(start < 1.1 * gap, start).otherwise(gap / 2)
        + F.when(c("e") < 1.1 * gap, c("e")).otherwise(gap / 2)
    )
    return staged.select(*keys, "t", "sample_count", "increase", (c("increase") * extended / c("d") / span).alias("rate"))


def counter_rate(samples: DataFrame, metric: str, rate_name: str, window_minutes: int = WINDOW_MINUTES) -> DataFrame:
    """Per instance and minute: samples in the window, increase and per-second rate of one counter."""
    series = distinct_samples(samples.filter(F.col("metric") == metric))
    out = windowed_increase(series, ["instance"], window_minutes)
    return out.select("instance", F.timestamp_micros("t").alias("eval_ts"), "sample_count", "increase", F.col("rate").alias(rate_name))


def request_rate(samples: DataFrame, window_minutes: int = WINDOW_MINUTES) -> DataFrame:
    return counter_rate(samples, REQUESTS_METRIC, "request_rate", window_minutes)


def error_rate(samples: DataFrame, window_minutes: int = WINDOW_MINUTES) -> DataFrame:
    """Errors per second (not a share of requests)."""
    return counter_rate(samples, ERRORS_METRIC, "error_rate", window_minutes)


def le_bound(le: Column) -> Column:
    return F.when(le == "+Inf", F.lit(float("inf"))).otherwise(le.cast("double"))


def latency_quantiles(samples: DataFrame, window_minutes: int = WINDOW_MINUTES, quantiles: list[float] = QUANTILES) -> DataFrame:
    """Latency quantiles (p50, p95 by default) per minute from bucket rates summed over instances, made monotone in le."""
    series = distinct_samples(samples.filter(F.col("metric") == BUCKET_METRIC)).withColumn("bound", le_bound(F.col("le")))
    rates = windowed_increase(series, ["instance", "bound"], window_minutes)
    per_le = rates.groupBy("t", "bound").agg(F.sum("rate").alias("value"))
    per_t = per_le.groupBy("t").agg(F.array_sort(F.collect_list(F.struct("bound", "value"))).alias("raw"))
    raw = F.col("raw")
    monotone = F.transform(
        raw, lambda b, i: F.struct(b["bound"].alias("bound"), F.array_max(F.slice(raw, 1, i + 1)["value"]).alias("value"))
    )
    staged = per_t.select("t", monotone.alias("bk"))
    return staged.select(F.timestamp_micros("t").alias("eval_ts"), F.inline(quantile_rows(F.col("bk"), quantiles)))


def previous_in_series(df: DataFrame, keys: list[str], time_us: str, value: str, bucket_us: int = 86_400_000_000) -> DataFrame:
    """Adds ``previous_value``: the value of the row just before, in time order, within the same series.

    Rows are ordered within (series, day) windows; the previous value of a
    day's first row comes from the last row of the series' latest earlier
    non-empty day (a one-row-per-series-day table), so no window spans a
    whole series.
    """
    b = F.floor(F.col(time_us) / bucket_us)
    staged = df.withColumn("_day", b)
    in_day = Window.partitionBy(*keys, "_day").orderBy(time_us)
    lasts = staged.groupBy(*keys, "_day").agg(F.max_by(value, time_us).alias("_last"))
    day_order = Window.partitionBy(*keys).orderBy("_day")
    carried = lasts.select(*keys, "_day", F.lag("_last").over(day_order).alias("_carry"))
    joined = staged.withColumn("_prev", F.lag(value).over(in_day)).join(carried, [*keys, "_day"], "left")
    return joined.withColumn("previous_value", F.coalesce("_prev", "_carry")).drop("_day", "_prev", "_carry")


def counter_reset_events(samples: DataFrame) -> DataFrame:
    """Samples whose value fell below the previous sample of the same (instance, metric, le) series."""
    series = distinct_samples(samples).select(
        "instance", "metric", "le", F.coalesce("le", F.lit("")).alias("_le"), "scraped_at", epoch_micros("scraped_at").alias("_us"), "value"
    )
    with_prev = previous_in_series(series, ["instance", "metric", "_le"], "_us", "value")
    return with_prev.filter(F.col("value") < F.col("previous_value")).select(
        "instance", "metric", "le", "scraped_at", "previous_value", "value"
    )


def approx_latency_percentiles(log: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per UTC day and model: exact request count and approximate p50, p95, p99 latency.

    percentile_approx returns observed values with rank error at most n /
    accuracy, from mergeable sketches built partially on each task.
    """
    grouped = (
        distinct_requests(log, "ts", "model_name", "latency_seconds")
        .groupBy(utc_day("ts").alias("day"), "model_name")
        .agg(
            F.count(F.lit(1)).alias("request_count"),
            F.percentile_approx("latency_seconds", [0.5, 0.95, 0.99], accuracy).alias("p"),
        )
    )
    return grouped.select("day", "model_name", "request_count", F.col("p")[0].alias("p50"), F.col("p")[1].alias("p95"), F.col("p")[2].alias("p99"))


def model_traffic_by_version(log: DataFrame) -> DataFrame:
    """Per UTC day, model name and version (NULL its own group): traffic, failures and mean latency."""
    grouped = (
        distinct_requests(log, "ts", "model_name", "model_version", "is_error", "latency_seconds")
        .groupBy(utc_day("ts").alias("day"), "model_name", "model_version")
        .agg(F.count(F.lit(1)).alias("request_count"), F.count_if("is_error").alias("error_count"), F.avg("latency_seconds").alias("mean_latency"))
    )
    return grouped.select(
        "day", "model_name", "model_version", "request_count", "error_count",
        (F.col("error_count") / F.col("request_count")).alias("error_share"), "mean_latency",
    )
