-- inactive_paying_customers: appended to layers.sql
SELECT c.customer_id, c.is_active, c.churn_flag,
  CAST(count(*) AS BIGINT) AS payments, (CASE WHEN bool_or(isnan(r.net_revenue)) THEN CAST('nan' AS DOUBLE) ELSE CAST(sum(CAST(CAST(CASE WHEN isnan(r.net_revenue) THEN NULL ELSE r.net_revenue END AS VARCHAR) AS DECIMAL(38,18))) AS DOUBLE) END) AS revenue,
  max(r.recharge_day) AS last_recharge_day
FROM silver_customers c JOIN gold_revenue r ON c.customer_id = r.customer_id
WHERE c.is_active = false OR c.churn_flag = 1
GROUP BY c.customer_id, c.is_active, c.churn_flag
