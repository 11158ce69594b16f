import math
import re
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from courtline import tables
from courtline.operators import monitor as M
from courtline.plans import monitor as jobs
from courtline.plans import reference_sql
from courtline.session import task_count

from .oracle import assert_matches_by_key

SMALL = [
    ("request_rates_from_log", jobs.run_request_rates_from_log),
    ("latency_quantiles_from_log", jobs.run_latency_quantiles_from_log),
    ("request_rate", jobs.run_request_rate),
    ("error_rate", jobs.run_error_rate),
    ("latency_quantiles", jobs.run_latency_quantiles),
    ("counter_reset_events", jobs.run_counter_reset_events),
    ("model_traffic_by_version", jobs.run_model_traffic_by_version),
]


LARGE = [
    ("request_counter_samples", jobs.run_request_counter_samples, ["instance", "sample_ts"]),
    ("latency_histogram_samples", jobs.run_latency_histogram_samples, ["instance", "sample_ts", "le"]),
]


@pytest.mark.parametrize("name,job,keys", LARGE, ids=[c[0] for c in LARGE])
def test_cumulative_samples_match_sql(spark, sf_dir, tmp_path, name, job, keys):
    assert_matches_by_key(job(spark, sf_dir), reference_sql(name), sf_dir, keys, str(tmp_path), rel=1e-9)


T0 = datetime(2026, 12, 24, tzinfo=timezone.utc)


def at(delta: timedelta) -> datetime:
    """T0 + delta as the naive UTC value collected timestamps carry."""
    return (T0 + delta).replace(tzinfo=None)


def _log(spark, rows):
    # Made-up request log rows for the test: (id, seconds after T0, instance, is_error, latency).
    data = [(i, T0 + timedelta(seconds=s), "m", 1, inst, 200, err, lat) for i, s, inst, err, lat in rows]
    return spark.createDataFrame(data, tables.REQUEST_LOG)


def test_golden_quantiles_from_log(spark):
    log = _log(spark, [(1, 10, "a", False, 0.004), (2, 20, "a", False, 0.02), (3, 30, "b", True, 0.02), (4, 40, "b", False, 0.3), (4, 40, "b", False, 0.3)])
    got = {(r.eval_ts, r.quantile): r.latency_seconds for r in M.latency_quantiles_from_log(log).collect()}
    t = at(timedelta(minutes=1))
    assert got[(t, 0.5)] == pytest.approx(0.0175) and got[(t, 0.95)] == pytest.approx(0.45)
    assert len(got) == 10


def test_counters_fill_idle_minutes(spark):
    log = _log(spark, [(1, 0, "a", False, 0.1), (2, 30, "a", True, 0.1), (3, 185, "a", False, 0.1)])
    rows = [(r.sample_ts, r.requests_total, r.errors_total) for r in M.request_counter_samples(log).orderBy("sample_ts").collect()]
    assert rows == [
        (at(timedelta(minutes=1)), 2, 1),
        (at(timedelta(minutes=2)), 2, 1),
        (at(timedelta(minutes=3)), 2, 1),
        (at(timedelta(minutes=4)), 3, 1),
    ]


def _samples(spark, values, metric=M.REQUESTS_METRIC, step=30):
    rows = [(T0 + timedelta(seconds=5 + step * i), "job", "a", metric, None, float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, tables.METRIC_SAMPLES)


def test_rate_counts_restarts(spark):
    rates = M.request_rate(_samples(spark, [10, 15, 3, 8]))
    by_ts = {r.eval_ts: r for r in rates.collect()}
    r = by_ts[at(timedelta(minutes=2))]
    assert r.sample_count == 4 and r.increase == 13
    resets = M.counter_reset_events(_samples(spark, [10, 15, 3, 8])).collect()
    assert [(x.previous_value, x.value) for x in resets] == [(15.0, 3.0)]


def test_rate_extrapolation_by_hand(spark):
    # samples at 5 s, 35 s, 65 s after T0; evaluated at T0 + 2 min: window (T0 - 3 min, T0 + 2 min]
    r = {x.eval_ts: x for x in M.request_rate(_samples(spark, [100, 130, 160])).collect()}[at(timedelta(minutes=2))]
    d, gap = 60.0, 30.0
    start = min(5 + 180.0, d * 100 / 60)  # distance to zero is shorter than to the window start
    start_ext = start if start < 1.1 * gap else gap / 2
    end = 120 - 65.0
    end_ext = end if end < 1.1 * gap else gap / 2
    assert r.request_rate == pytest.approx(60 * (d + start_ext + end_ext) / d / 300)


def test_counter_resets_across_days(spark):
    rows = [
        (T0 + timedelta(hours=23, minutes=59), "job", "a", "x", None, 50.0),
        (T0 + timedelta(days=1, minutes=1), "job", "a", "x", None, 2.0),
        (T0 + timedelta(days=3), "job", "a", "x", None, 1.0),
        (T0 + timedelta(days=3), "job", "a", "x", "0.5", 9.0),
    ]
    got = M.counter_reset_events(spark.createDataFrame(rows, tables.METRIC_SAMPLES)).orderBy("scraped_at").collect()
    assert [(r.previous_value, r.value, r.le) for r in got] == [(50.0, 2.0, None), (2.0, 1.0, None)]


def test_approx_percentiles_within_rank_error(spark, sf_dir):
    got = jobs.run_approx_latency_percentiles(spark, sf_dir)
    log = M.distinct_requests(spark.read.parquet(f"{sf_dir}/request_log.parquet"), "ts", "model_name", "latency_seconds")
    from courtline.functions.columns import utc_day

    groups = log.groupBy(utc_day("ts").alias("day"), "model_name").agg(F.sort_array(F.collect_list("latency_seconds")).alias("v"))
    exact = {(r.day, r.model_name): r.v for r in groups.collect()}
    rows = got.collect()
    assert len(rows) == len(exact)
    for r in rows:
        values = exact[(r.day, r.model_name)]
        n = len(values)
        assert r.request_count == n and r.p50 <= r.p95 <= r.p99
        for q, v in [(0.5, r.p50), (0.95, r.p95), (0.99, r.p99)]:
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n


def test_longer_window_and_step_match_brute_force(spark):
    import random

    rng = random.Random(3)
    # Made-up request log rows for the test, spread over two hours on two instances.
    rows = [(i, rng.uniform(0, 7200), rng.choice("ab"), rng.random() < 0.2, rng.uniform(0.001, 3)) for i in range(300)]
    log = _log(spark, rows)
    got = {(r.instance, r.eval_ts): (r.request_count, r.error_count) for r in M.request_rates_from_log(log, window_minutes=10).collect()}
    expected = {}
    for _, s, inst, err, _ in rows:
        first = math.ceil(s / 60)
        for k in range(10):
            t = at(timedelta(minutes=first + k))
            n, e = expected.get((inst, t), (0, 0))
            expected[(inst, t)] = (n + 1, e + int(err))
    assert got == expected
    step = 5 * 60_000_000
    samples = M.request_counter_samples(log, step_us=step).collect()
    for r in samples:
        t = (r.sample_ts - at(timedelta(0))).total_seconds()
        assert t % 300 == 0
        assert r.requests_total == sum(1 for _, s, inst, _, _ in rows if inst == r.instance and s < t)


def test_custom_bounds_and_quantiles(spark):
    log = _log(spark, [(1, 10, "a", False, 0.004), (2, 20, "a", False, 0.02), (3, 30, "b", True, 0.02), (4, 40, "b", False, 0.3)])
    bounds = [0.01, 0.1, 1.0, float("inf")]
    got = {(r.eval_ts, r.quantile): r.latency_seconds for r in M.latency_quantiles_from_log(log, quantiles=[0.25, 0.75], bounds=bounds).collect()}
    t = at(timedelta(minutes=1))
    # cumulative counts 1, 3, 4, 4: rank 1 falls in the first bucket, rank 3 at the top of the second
    assert got[(t, 0.25)] == pytest.approx(0.01) and got[(t, 0.75)] == pytest.approx(0.1)
    labels = {r.le for r in M.latency_histogram_samples(log, bounds=bounds).collect()}
    assert labels == {"0.01", "0.1", "1.0", "+Inf"}


def test_a_longer_log_goes_to_more_tasks(spark):
    assert task_count(spark, 10) == spark.sparkContext.defaultParallelism
    assert task_count(spark, 10_000_000) == 20


@pytest.mark.parametrize("job", [jobs.run_request_rates_from_log, jobs.run_request_counter_samples, jobs.run_latency_histogram_samples])
def test_requests_are_dealt_out_by_id_before_copies_are_dropped(spark, small_dir, job):
    plan = job(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(request_id" in plan and "REPARTITION_BY_NUM" in plan


@pytest.mark.parametrize("job", [jobs.run_request_counter_samples, jobs.run_latency_histogram_samples])
def test_running_totals_are_ordered_within_a_day(spark, small_dir, job):
    plan = job(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"hashpartitioning\(series#\d+, \d+\), REPARTITION_BY_NUM", plan)


def test_running_totals_go_on_over_days(spark):
    # Made-up requests on days apart, some at midnight and some without an instance.
    day = 86_400
    seconds = [(30, "a"), (day - 60, "a"), (day - 1, "a"), (day, None), (3 * day, "a"), (3 * day + 61, None), (5 * day, "a")]
    log = _log(spark, [(i, s, inst, i % 2 == 0, 0.5) for i, (s, inst) in enumerate(seconds)])
    for inst in ("a", None):
        own = [(s, i % 2 == 0) for i, (s, of) in enumerate(seconds) if of == inst]
        rows = M.request_counter_samples(log).where(F.col("instance").eqNullSafe(F.lit(inst))).orderBy("sample_ts").collect()
        ends = [60 * k for k in range(own[0][0] // 60 + 1, own[-1][0] // 60 + 2)]
        assert [r.sample_ts for r in rows] == [at(timedelta(seconds=t)) for t in ends]
        assert [(r.requests_total, r.errors_total) for r in rows] == [(sum(s < t for s, _ in own), sum(s < t and e for s, e in own)) for t in ends]


def test_histograms_go_to_more_tasks_than_counters(spark, monkeypatch):
    asked = []
    monkeypatch.setattr(M, "task_count", lambda *size: asked.append(task_count(spark, 10**7 * size[1], *size[2:])) or 4)
    log = _log(spark, [(1, 10, "a", False, 0.004)])
    M.request_counter_samples(log)
    M.latency_histogram_samples(log)
    assert max(asked[2:]) > 2 * max(asked[:2])
