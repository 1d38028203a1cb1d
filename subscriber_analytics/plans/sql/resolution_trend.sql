-- resolution_trend: appended to layers.sql
SELECT CAST(date_trunc('month', complaint_day) AS DATE) AS month,
  CAST(count(*) AS BIGINT) AS complaints,
  CAST(sum(resolution_days) AS DOUBLE) / count(resolution_days) AS avg_resolution_days
FROM gold_complaints WHERE complaint_day IS NOT NULL GROUP BY 1 ORDER BY 1
