-- Per instance and whole minute t: requests and errors with t - 300 s < ts <= t, and their per-second rates.
WITH r AS (SELECT DISTINCT ON (request_id) * FROM request_log),
ev AS (
  SELECT instance, is_error, (epoch_us(ts) + 59999999) // 60000000 * 60000000 AS c FROM r
),
w AS (
  SELECT instance, c + k * 60000000 AS t, is_error FROM ev, range(0, 5) AS g(k)
)
SELECT instance, to_timestamp(t / 1000000) AS eval_ts, COUNT(*)::BIGINT AS request_count,
  (COUNT(*) FILTER (WHERE is_error))::BIGINT AS error_count,
  COUNT(*) / 300.0 AS request_rate, (COUNT(*) FILTER (WHERE is_error)) / 300.0 AS error_rate
FROM w GROUP BY instance, t
