-- Scraped samples below the previous sample of the same series.
WITH d AS (SELECT DISTINCT instance, metric, le, scraped_at, value FROM metric_samples),
p AS (SELECT *, LAG(value) OVER (PARTITION BY instance, metric, le ORDER BY scraped_at) AS previous_value FROM d)
SELECT instance, metric, le, scraped_at, previous_value, value FROM p WHERE value < previous_value
