-- p50 and p95 latency over t - 300 s < ts <= t, every minute, from bucket counts over all instances.
WITH r AS (SELECT DISTINCT ON (request_id) * FROM request_log),
ev AS (SELECT latency_seconds, (epoch_us(ts) + 59999999) // 60000000 * 60000000 AS c FROM r),
w AS (SELECT c + k * 60000000 AS t, latency_seconds FROM ev, range(0, 5) AS g(k)),
s AS (
  SELECT t,
    COUNT(*) FILTER (WHERE latency_seconds <= 0.005) AS b0,
    COUNT(*) FILTER (WHERE latency_seconds <= 0.01) AS b1,
    COUNT(*) FILTER (WHERE latency_seconds <= 0.025) AS b2,
    COUNT(*) FILTER (WHERE latency_seconds <= 0.05) AS b3,
    COUNT(*) FILTER (WHERE latency_seconds <= 0.075) AS b4,
    COUNT(*) FILTER (WHERE latency_seconds <= 0.1) AS b5,
    COUNT(*) FILTER (WHERE latency_seconds <= 0.25) AS b6,
    COUNT(*) FILTER (WHERE latency_seconds <= 0.5) AS b7,
    COUNT(*) FILTER (WHERE latency_seconds <= 0.75) AS b8,
    COUNT(*) FILTER (WHERE latency_seconds <= 1.0) AS b9,
    COUNT(*) FILTER (WHERE latency_seconds <= 2.5) AS b10,
    COUNT(*) FILTER (WHERE latency_seconds <= 5.0) AS b11,
    COUNT(*) FILTER (WHERE latency_seconds <= 7.5) AS b12,
    COUNT(*) FILTER (WHERE latency_seconds <= 10.0) AS b13,
    COUNT(*) AS b14
  FROM w GROUP BY t
),
bk AS (
  SELECT s.t, v.bound, v.value::DOUBLE AS value FROM s, LATERAL (VALUES
      (0.005, s.b0),
      (0.01, s.b1),
      (0.025, s.b2),
      (0.05, s.b3),
      (0.075, s.b4),
      (0.1, s.b5),
      (0.25, s.b6),
      (0.5, s.b7),
      (0.75, s.b8),
      (1.0, s.b9),
      (2.5, s.b10),
      (5.0, s.b11),
      (7.5, s.b12),
      (10.0, s.b13),
      ('Infinity'::DOUBLE, s.b14)
    ) AS v(bound, value)
),
tot AS (SELECT t, value AS total FROM bk WHERE isinf(bound)),
qs AS (SELECT unnest([0.5, 0.95]::DOUBLE[]) AS q),
ts_all AS (SELECT DISTINCT t FROM bk),
prev AS (
  SELECT t, bound, value, LAG(bound) OVER o AS pbound, LAG(value) OVER o AS pvalue,
         bound = MAX(bound) OVER (PARTITION BY t) AS top
  FROM bk WINDOW o AS (PARTITION BY t ORDER BY bound)
),
pick AS (
  SELECT a.t, q.q, tot.total, MIN(b.bound) FILTER (WHERE b.value >= q.q * tot.total) AS bound
  FROM ts_all a CROSS JOIN qs q LEFT JOIN tot ON tot.t = a.t LEFT JOIN bk b ON b.t = a.t
  GROUP BY a.t, q.q, tot.total
)
SELECT to_timestamp(p.t / 1000000) AS eval_ts, p.q AS quantile,
  CASE WHEN p.total IS NULL OR p.total = 0 THEN NULL
       WHEN v.top THEN v.pbound
       ELSE COALESCE(v.pbound, 0) + (v.bound - COALESCE(v.pbound, 0)) * (p.q * p.total - COALESCE(v.pvalue, 0)) / (v.value - COALESCE(v.pvalue, 0))
  END AS latency_seconds
FROM pick p LEFT JOIN prev v ON v.t = p.t AND v.bound = p.bound
