-- usage_by_hour_of_day: appended to layers.sql
SELECT CAST(substr(session_date, 12, 2) AS INTEGER) AS hour,
  CAST(count(*) AS BIGINT) AS sessions, (CASE WHEN bool_or(isnan(data_used_gb)) THEN CAST('nan' AS DOUBLE) ELSE sum(CAST(round(CASE WHEN isnan(data_used_gb) THEN 0 ELSE data_used_gb END * 100) AS BIGINT)) / 100.0 END) AS total_data_gb,
  CAST(sum(session_duration_min) AS DOUBLE) / count(session_duration_min) AS avg_duration_min
FROM silver_usage
WHERE regexp_full_match(session_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
  AND CAST(substr(session_date, 12, 2) AS INTEGER) BETWEEN 0 AND 23
GROUP BY 1
