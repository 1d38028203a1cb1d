-- monthly_active_customers: appended to layers.sql
SELECT CAST(date_trunc('month', usage_date) AS DATE) AS month,
  CAST(count(DISTINCT customer_id) AS BIGINT) AS active_customers,
  CAST(count(*) AS BIGINT) AS sessions, (CASE WHEN bool_or(isnan(data_used_gb)) THEN CAST('nan' AS DOUBLE) ELSE sum(CAST(round(CASE WHEN isnan(data_used_gb) THEN 0 ELSE data_used_gb END * 100) AS BIGINT)) / 100.0 END) AS total_data_gb
FROM silver_usage WHERE usage_date IS NOT NULL GROUP BY 1 ORDER BY 1
