-- Per instance and whole minute t: cumulative requests and errors with ts < t, idle minutes included.
WITH r AS (SELECT DISTINCT ON (request_id) * FROM request_log),
pm AS (
  SELECT instance, (epoch_us(ts) // 60000000 + 1) * 60000000 AS m, COUNT(*) AS n, COUNT(*) FILTER (WHERE is_error) AS e
  FROM r GROUP BY ALL
),
grid AS (
  SELECT instance, unnest(range(MIN(m), MAX(m) + 60000000, 60000000)) AS m FROM pm GROUP BY instance
)
SELECT g.instance, to_timestamp(g.m / 1000000) AS sample_ts,
  (SUM(COALESCE(p.n, 0)) OVER w)::BIGINT AS requests_total,
  (SUM(COALESCE(p.e, 0)) OVER w)::BIGINT AS errors_total
FROM grid g LEFT JOIN pm p ON p.instance = g.instance AND p.m = g.m
WINDOW w AS (PARTITION BY g.instance ORDER BY g.m ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
