-- Per instance, whole minute t and bucket: cumulative latency bucket counts and latency sum of requests with ts < t.
WITH r AS (SELECT DISTINCT ON (request_id) * FROM request_log),
pm AS (
  SELECT instance, (epoch_us(ts) // 60000000 + 1) * 60000000 AS m,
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
    COUNT(*) AS b14,
    SUM(latency_seconds) AS s
  FROM r GROUP BY ALL
),
grid AS (
  SELECT instance, unnest(range(MIN(m), MAX(m) + 60000000, 60000000)) AS m FROM pm GROUP BY instance
),
cum AS (
  SELECT g.instance, g.m,
  SUM(COALESCE(p.b0, 0)) OVER w AS b0,
  SUM(COALESCE(p.b1, 0)) OVER w AS b1,
  SUM(COALESCE(p.b2, 0)) OVER w AS b2,
  SUM(COALESCE(p.b3, 0)) OVER w AS b3,
  SUM(COALESCE(p.b4, 0)) OVER w AS b4,
  SUM(COALESCE(p.b5, 0)) OVER w AS b5,
  SUM(COALESCE(p.b6, 0)) OVER w AS b6,
  SUM(COALESCE(p.b7, 0)) OVER w AS b7,
  SUM(COALESCE(p.b8, 0)) OVER w AS b8,
  SUM(COALESCE(p.b9, 0)) OVER w AS b9,
  SUM(COALESCE(p.b10, 0)) OVER w AS b10,
  SUM(COALESCE(p.b11, 0)) OVER w AS b11,
  SUM(COALESCE(p.b12, 0)) OVER w AS b12,
  SUM(COALESCE(p.b13, 0)) OVER w AS b13,
  SUM(COALESCE(p.b14, 0)) OVER w AS b14,
  SUM(COALESCE(p.s, 0)) OVER w AS latency_sum
  FROM grid g LEFT JOIN pm p ON p.instance = g.instance AND p.m = g.m
  WINDOW w AS (PARTITION BY g.instance ORDER BY g.m ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT c.instance, to_timestamp(c.m / 1000000) AS sample_ts, v.le, v.bucket_count::BIGINT AS bucket_count, c.latency_sum
FROM cum c, LATERAL (VALUES
      ('0.005', c.b0),
      ('0.01', c.b1),
      ('0.025', c.b2),
      ('0.05', c.b3),
      ('0.075', c.b4),
      ('0.1', c.b5),
      ('0.25', c.b6),
      ('0.5', c.b7),
      ('0.75', c.b8),
      ('1.0', c.b9),
      ('2.5', c.b10),
      ('5.0', c.b11),
      ('7.5', c.b12),
      ('10.0', c.b13),
      ('+Inf', c.b14)
    ) AS v(le, bucket_count)
