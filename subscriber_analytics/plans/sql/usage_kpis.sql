-- usage_kpis: appended to layers.sql
SELECT (CASE WHEN bool_or(isnan(data_used_gb)) THEN CAST('nan' AS DOUBLE) ELSE sum(CAST(round(CASE WHEN isnan(data_used_gb) THEN 0 ELSE data_used_gb END * 100) AS BIGINT)) / 100.0 END) AS total_data_gb,
  CAST(sum(session_duration_min) AS DOUBLE) / count(session_duration_min) AS avg_session_min,
  CAST(count(*) AS BIGINT) AS total_sessions FROM gold_usage
