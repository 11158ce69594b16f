"""Compare a Spark result with an independent DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import math
import os
from datetime import datetime, timezone

import duckdb

TABLES = [
    "conferences", "teams", "players", "player_season_stats", "team_entries", "roster_entries",
    "change_requests", "score_requests", "request_log", "metric_samples", "model_versions",
]


def duck(sf_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(sf_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=timezone.utc)
        return v.astimezone(timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple((k, _norm(x)) for k, x in sorted(v.items()))
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def _close(a, b, rel=1e-9):
    if isinstance(a, float) and isinstance(b, float):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    return a == b


def assert_matches(df, sql: str, sf_dir: str, rel: float = 1e-9):
    spark_rows = sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)
    con = duck(sf_dir)
    result = con.execute(sql)
    names = [d[0] for d in result.description]
    duck_rows = sorted((tuple(_norm(v) for v in r) for r in result.fetchall()), key=_key)
    assert df.columns == names, (df.columns, names)
    assert len(spark_rows) == len(duck_rows), (len(spark_rows), len(duck_rows))
    for a, b in zip(spark_rows, duck_rows):
        assert _close(a, b, rel), (a, b)


def assert_matches_by_key(df, sql: str, sf_dir: str, keys: list[str], tmp_dir: str, rel: float = 1e-9):
    """Compare large results inside DuckDB: write the Spark rows to Parquet and join them to the SQL on keys."""
    path = os.path.join(tmp_dir, "spark_result")
    df.write.mode("overwrite").parquet(path)
    con = duck(sf_dir)
    con.execute(f"CREATE VIEW spark_result AS SELECT * FROM read_parquet('{path}/*.parquet')")
    con.execute(f"CREATE TEMP TABLE oracle_result AS {sql}")
    names = [d[0] for d in con.execute("SELECT * FROM oracle_result LIMIT 0").description]
    assert df.columns == names, (df.columns, names)
    n_spark = con.execute("SELECT COUNT(*) FROM spark_result").fetchall()[0][0]
    n_oracle = con.execute("SELECT COUNT(*) FROM oracle_result").fetchall()[0][0]
    assert n_spark == n_oracle, (n_spark, n_oracle)
    types = dict(con.execute("SELECT column_name, column_type FROM (DESCRIBE oracle_result)").fetchall())
    on = " AND ".join(f"s.{k} IS NOT DISTINCT FROM o.{k}" for k in keys)
    checks = []
    for c in names:
        if c in keys:
            continue
        if types[c] in ("DOUBLE", "FLOAT"):
            checks.append(
                f"NOT ((s.{c} IS NULL AND o.{c} IS NULL) OR abs(s.{c} - o.{c}) <= {rel} * greatest(1.0, abs(o.{c})))"
            )
        else:
            checks.append(f"s.{c} IS DISTINCT FROM o.{c}")
    where = " OR ".join(checks) if checks else "FALSE"
    bad = con.execute(
        f"SELECT COUNT(*) FROM oracle_result o LEFT JOIN spark_result s ON {on} WHERE s.{keys[0]} IS NULL AND o.{keys[0]} IS NOT NULL OR ({where})"
    ).fetchall()[0][0]
    sample = con.execute(f"SELECT * FROM oracle_result o LEFT JOIN spark_result s ON {on} WHERE {where} LIMIT 3").fetchall()
    assert bad == 0, (bad, sample)
