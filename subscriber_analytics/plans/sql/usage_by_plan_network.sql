-- usage_by_plan_network: appended to layers.sql
SELECT p.network_category, CAST(count(*) AS BIGINT) AS sessions,
  (CASE WHEN bool_or(isnan(u.data_used_gb)) THEN CAST('nan' AS DOUBLE) ELSE sum(CAST(round(CASE WHEN isnan(u.data_used_gb) THEN 0 ELSE u.data_used_gb END * 100) AS BIGINT)) / 100.0 END) AS total_data_gb
FROM silver_usage u LEFT JOIN silver_plans p ON u.plan_id = p.plan_id GROUP BY p.network_category
