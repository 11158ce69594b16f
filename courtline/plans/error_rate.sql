-- Per instance and whole minute: extrapolated five-minute error rate of a scraped counter, restarts counted from zero.
WITH d AS (
  SELECT DISTINCT instance, metric, le, scraped_at, value FROM metric_samples WHERE metric = 'team_win_prediction_errors_total'
),
pts AS (SELECT instance, epoch_us(scraped_at) AS us, value FROM d),
win AS (
  SELECT instance, (us + 59999999) // 60000000 * 60000000 + k * 60000000 AS t, us, value FROM pts, range(0, 5) AS g(k)
),
steps AS (
  SELECT *, LAG(value) OVER (PARTITION BY instance, t ORDER BY us) AS pv,
         ROW_NUMBER() OVER (PARTITION BY instance, t ORDER BY us) AS rn
  FROM win
),
agg AS (
  SELECT instance, t, COUNT(*) AS n,
    SUM(CASE WHEN pv IS NULL THEN 0 WHEN value >= pv THEN value - pv ELSE value END) AS inc,
    (MAX(us) - MIN(us)) / 1e6 AS d, (MIN(us) - (t - 300000000)) / 1e6 AS s0, (t - MAX(us)) / 1e6 AS e,
    MAX(value) FILTER (WHERE rn = 1) AS v0
  FROM steps GROUP BY instance, t HAVING COUNT(*) >= 2
),
ext AS (
  SELECT *, d / (n - 1) AS g,
    CASE WHEN inc > 0 AND v0 >= 0 THEN LEAST(s0, d * v0 / inc) ELSE s0 END AS st
  FROM agg
),
rates AS (
  SELECT instance, t, n, inc,
    inc * (d + CASE WHEN st < 1.1 * g THEN st ELSE g / 2 END + CASE WHEN e < 1.1 * g THEN e ELSE g / 2 END) / d / 300 AS rate
  FROM ext
)
SELECT instance, to_timestamp(t / 1000000) AS eval_ts, n::BIGINT AS sample_count, inc AS increase, rate AS error_rate FROM rates
