-- daily_usage_stream: appended to layers.sql
SELECT customer_id, usage_date, CAST(count(*) AS BIGINT) AS sessions,
  (CASE WHEN bool_or(isnan(data_used_gb)) THEN CAST('nan' AS DOUBLE) ELSE sum(CAST(round(CASE WHEN isnan(data_used_gb) THEN 0 ELSE data_used_gb END * 100) AS BIGINT)) / 100.0 END) AS total_data_gb, CAST(sum(session_duration_min) AS BIGINT) AS total_minutes
FROM silver_usage WHERE usage_date IS NOT NULL GROUP BY customer_id, usage_date
