-- Daily traffic, failures and mean latency per model name and version.
WITH r AS (SELECT DISTINCT ON (request_id) * FROM request_log)
SELECT DATE '1970-01-01' + CAST(epoch_us(ts) // 86400000000 AS INTEGER) AS day, model_name, model_version,
  COUNT(*)::BIGINT AS request_count, (COUNT(*) FILTER (WHERE is_error))::BIGINT AS error_count,
  (COUNT(*) FILTER (WHERE is_error)) / COUNT(*)::DOUBLE AS error_share, AVG(latency_seconds) AS mean_latency
FROM r GROUP BY ALL
