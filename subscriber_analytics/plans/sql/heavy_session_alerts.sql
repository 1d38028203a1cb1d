-- heavy_session_alerts: appended to layers.sql
SELECT u.usage_id, u.customer_id, u.data_used_gb, c.plan_id AS current_plan_id,
  p.data_quota_gb
FROM silver_usage u LEFT JOIN silver_customers c ON u.customer_id = c.customer_id
LEFT JOIN silver_plans p ON c.plan_id = p.plan_id
WHERE NOT isnan(u.data_used_gb) AND u.data_used_gb >= 5
