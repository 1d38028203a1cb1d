-- usage_by_category: appended to layers.sql
SELECT usage_category, CAST(count(*) AS BIGINT) AS sessions,
  (CASE WHEN bool_or(isnan(data_used_gb)) THEN CAST('nan' AS DOUBLE) ELSE sum(CAST(round(CASE WHEN isnan(data_used_gb) THEN 0 ELSE data_used_gb END * 100) AS BIGINT)) / 100.0 END) AS total_data_gb FROM gold_usage GROUP BY usage_category
