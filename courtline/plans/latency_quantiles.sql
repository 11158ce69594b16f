-- p50 and p95 latency per minute from scraped bucket rates summed over instances, made monotone in le.
WITH d AS (
  SELECT DISTINCT instance, metric, le, scraped_at, value FROM metric_samples WHERE metric = 'team_win_prediction_request_latency_seconds_bucket'
),
pts AS (SELECT instance, le, epoch_us(scraped_at) AS us, value FROM d),
win AS (
  SELECT instance, le, (us + 59999999) // 60000000 * 60000000 + k * 60000000 AS t, us, value FROM pts, range(0, 5) AS g(k)
),
steps AS (
  SELECT *, LAG(value) OVER (PARTITION BY instance, le, t ORDER BY us) AS pv,
         ROW_NUMBER() OVER (PARTITION BY instance, le, t ORDER BY us) AS rn
  FROM win
),
agg AS (
  SELECT instance, le, t, COUNT(*) AS n,
    SUM(CASE WHEN pv IS NULL THEN 0 WHEN value >= pv THEN value - pv ELSE value END) AS inc,
    (MAX(us) - MIN(us)) / 1e6 AS d, (MIN(us) - (t - 300000000)) / 1e6 AS s0, (t - MAX(us)) / 1e6 AS e,
    MAX(value) FILTER (WHERE rn = 1) AS v0
  FROM steps GROUP BY instance, le, t HAVING COUNT(*) >= 2
),
ext AS (
  SELECT *, d / (n - 1) AS g,
    CASE WHEN inc > 0 AND v0 >= 0 THEN LEAST(s0, d * v0 / inc) ELSE s0 END AS st
  FROM agg
),
rates AS (
  SELECT instance, le, t, n, inc,
    inc * (d + CASE WHEN st < 1.1 * g THEN st ELSE g / 2 END + CASE WHEN e < 1.1 * g THEN e ELSE g / 2 END) / d / 300 AS rate
  FROM ext
),
summed AS (
  SELECT t, CASE WHEN le = '+Inf' THEN 'Infinity'::DOUBLE ELSE le::DOUBLE END AS bound, SUM(rate) AS raw FROM rates GROUP BY ALL
),
bk AS (
  SELECT t, bound, MAX(raw) OVER (PARTITION BY t ORDER BY bound ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS value FROM summed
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
