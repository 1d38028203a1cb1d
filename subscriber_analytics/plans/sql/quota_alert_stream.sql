-- quota_alert_stream: appended to layers.sql
SELECT customer_id, month, usage_id, data_quota_gb, used_gb
FROM (SELECT u.customer_id, u.month, u.usage_id, p.data_quota_gb,
    CAST(sum(u.hundredths) OVER (PARTITION BY u.customer_id, u.month ORDER BY u.usage_id) AS BIGINT) / 100.0 AS used_gb
  FROM (SELECT customer_id, usage_id, CAST(date_trunc('month', usage_date) AS DATE) AS month,
      CAST(round(data_used_gb * 100) AS BIGINT) AS hundredths
    FROM silver_usage
    WHERE usage_id IS NOT NULL AND usage_date IS NOT NULL AND NOT isnan(data_used_gb)) u
  JOIN silver_customers c ON u.customer_id = c.customer_id
  JOIN silver_plans p ON c.plan_id = p.plan_id)
WHERE used_gb > data_quota_gb
QUALIFY row_number() OVER (PARTITION BY customer_id, month ORDER BY usage_id) = 1
