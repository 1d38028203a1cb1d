-- quota_overage_by_month: appended to layers.sql
SELECT m.customer_id, m.month, c.plan_id, p.data_quota_gb, m.used_gb,
  m.used_gb - p.data_quota_gb AS overage_gb
FROM (SELECT customer_id, CAST(date_trunc('month', usage_date) AS DATE) AS month, (CASE WHEN bool_or(isnan(data_used_gb)) THEN CAST('nan' AS DOUBLE) ELSE sum(CAST(round(CASE WHEN isnan(data_used_gb) THEN 0 ELSE data_used_gb END * 100) AS BIGINT)) / 100.0 END) AS used_gb
  FROM silver_usage WHERE usage_date IS NOT NULL GROUP BY 1, 2) m
JOIN silver_customers c ON m.customer_id = c.customer_id
JOIN silver_plans p ON c.plan_id = p.plan_id
WHERE NOT isnan(m.used_gb) AND m.used_gb > p.data_quota_gb
