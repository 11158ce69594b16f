"""Percentiles, drift, season inputs and the backtest, against plain Python over the same rows."""

import math
from collections import defaultdict
from datetime import datetime, timezone

import numpy as np

from courtline.operators import distribution, features, model
from courtline.plans import monitor, training
from courtline.plans.features import run_team_season_win_model_inputs
from courtline.tables import MODEL_FEATURES, TARGET

DAY = datetime(2026, 12, 1, 12, tzinfo=timezone.utc)


def test_percentiles_are_observed_values(spark):
    rows = [(i, DAY, "a", float(i)) for i in (1, 2, 3, 4, 4)] + [(9, DAY, "b", 0.0)]
    log = spark.createDataFrame(rows, "request_id bigint, ts timestamp, instance string, latency_seconds double")
    got = {r["instance"]: tuple(r)[2:] for r in distribution.latency_by_instance(log).collect()}
    assert got == {"a": (4, 2.0, 4.0, 4.0), "b": (1, 0.0, 0.0, 0.0)}


def test_percentiles_match_sorted_latencies(spark, small_dir):
    groups = defaultdict(dict)
    for r in spark.read.parquet(f"{small_dir}/request_log.parquet").collect():
        groups[r["ts"].astimezone(timezone.utc).date(), r["instance"]][r["request_id"]] = r["latency_seconds"]
    want = {}
    for key, found in groups.items():
        values = sorted(found.values())
        want[key] = (len(values), *[values[-(-p * len(values) // 100) - 1] for p in (50, 95, 99)])
    got = {(r["day"], r["instance"]): tuple(r)[2:] for r in monitor.run_score_request_latency_by_instance(spark, small_dir).collect()}
    assert got == want


def test_drift_is_the_largest_gap_between_shares(spark):
    asked = [3.0, 4.0, 5.0, 5.0, math.inf, math.nan]
    requests = spark.createDataFrame([(i, DAY, x, -x) for i, x in enumerate(asked)], "request_id bigint, received_at timestamp, f double, g double")
    learnt = spark.createDataFrame([(x, -x) for x in (1.0, 2.0, 3.0, 4.0)], "f double, g double")
    got = distribution.feature_drift(requests, learnt, ["f", "g"]).orderBy("feature").collect()
    assert [tuple(r)[1:] for r in got] == [("f", 4, 4, 0.5), ("g", 4, 4, 0.5)]
    empty = distribution.feature_drift(requests, learnt.limit(0), ["f"]).first()
    assert tuple(empty)[2:] == (4, 0, None)


def test_season_inputs_use_only_that_season(spark, small_dir):
    rows = run_team_season_win_model_inputs(spark, small_dir)
    assert rows.columns == ["team_id", "season_year", *MODEL_FEATURES, TARGET]
    stats = spark.read.parquet(f"{small_dir}/player_season_stats.parquet").collect()
    players = {r["id"]: r for r in spark.read.parquet(f"{small_dir}/players.parquet").collect()}
    wins = {(r["team_id"], r["season_year"]): r["regular_season_wins"] for r in spark.read.parquet(f"{small_dir}/team_season_records.parquet").collect()}
    groups = defaultdict(list)
    for s in stats:
        if s["player_id"] in players:
            groups[players[s["player_id"]]["team_id"], s["season_year"]].append(s)
    got = {(r["team_id"], r["season_year"]): r for r in rows.collect()}
    assert got.keys() == groups.keys()
    for key, found in groups.items():
        roster = [players[i] for i in {s["player_id"] for s in found}]
        assert got[key]["player_count"] == len(roster) and got[key][TARGET] == wins.get(key)
        assert math.isclose(got[key]["upperclassman_ratio"], sum(p["class_year"] in ("JR", "SR", "GR") for p in roster) / len(roster))
        assert got[key]["team_total_rebounds"] == sum(s["offensive_rebounds"] + s["defensive_rebounds"] for s in found)


def test_backtest_learns_from_earlier_seasons_only(spark):
    random = np.random.default_rng(3)
    rows = [(year, float(x), int(3 * x + (year - 2019) * 5)) for year in (2019, 2020, 2022) for x in random.integers(0, 9, 12)]
    table = spark.createDataFrame(rows, f"season_year int, x double, {TARGET} int")
    got = {r["season_year"]: r for r in model.backtest_by_season(table, ["x"]).collect()}
    assert got.keys() == {2020, 2022}
    for year, r in got.items():
        before, own = (np.array([(x, y) for s, x, y in rows if keep(s)]) for keep in (lambda s: s < year, lambda s: s == year))
        slope, intercept = np.polyfit(*before.T, 1)
        errors = own[:, 1] - intercept - slope * own[:, 0]
        assert (r["train_row_count"], r["test_row_count"]) == (len(before), len(own))
        assert math.isclose(r["mae"], abs(errors).mean()) and math.isclose(r["rmse"], (errors**2).mean() ** 0.5)


def test_backtest_job(spark, sf_dir):
    got = training.run_backtest_season_win_model(spark, sf_dir)
    assert got.columns == ["season_year", "train_row_count", "test_row_count", "mae", "rmse", "r2"] and got.count() > 0


def test_drift_job(spark, sf_dir):
    assert all(0 <= r["drift"] <= 1 for r in monitor.run_score_feature_drift(spark, sf_dir).collect())


def test_drift_deals_values_out_before_it_counts_them(spark):
    requests = spark.createDataFrame([(1, DAY, 1.0)], "request_id bigint, received_at timestamp, f double")
    drift = distribution.feature_drift(requests, requests.select("f"), ["f"])
    plan = drift._jdf.queryExecution().executedPlan().toString()
    assert "REPARTITION_BY_NUM" in plan and drift.first()["drift"] == 0
