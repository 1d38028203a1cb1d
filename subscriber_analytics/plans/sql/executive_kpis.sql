-- executive_kpis: appended to layers.sql
SELECT
  (SELECT CAST(count(*) AS BIGINT) FROM gold_churn) AS total_customers,
  (SELECT (CASE WHEN bool_or(isnan(net_revenue)) THEN CAST('nan' AS DOUBLE) ELSE CAST(sum(CAST(CAST(CASE WHEN isnan(net_revenue) THEN NULL ELSE net_revenue END AS VARCHAR) AS DECIMAL(38,18))) AS DOUBLE) END) FROM gold_revenue) AS total_revenue,
  (SELECT (CASE WHEN bool_or(isnan(data_used_gb)) THEN CAST('nan' AS DOUBLE) ELSE sum(CAST(round(CASE WHEN isnan(data_used_gb) THEN 0 ELSE data_used_gb END * 100) AS BIGINT)) / 100.0 END) FROM gold_usage) AS total_data_gb,
  (SELECT CAST(count(*) AS BIGINT) FROM gold_complaints) AS total_complaints
