-- customer_360: appended to layers.sql
SELECT c.customer_id, p.plan_name, c.customer_status,
  CAST(coalesce(u.sessions, 0) AS BIGINT) AS sessions,
  coalesce(u.total_data_gb, 0.0) AS total_data_gb, u.last_usage_date,
  CAST(coalesce(r.recharges, 0) AS BIGINT) AS recharges,
  coalesce(r.net_revenue, 0.0) AS net_revenue, r.last_recharge_day,
  CAST(coalesce(q.complaints, 0) AS BIGINT) AS complaints
FROM silver_customers c
LEFT JOIN silver_plans p ON c.plan_id = p.plan_id
LEFT JOIN (SELECT customer_id, count(*) AS sessions, (CASE WHEN bool_or(isnan(data_used_gb)) THEN CAST('nan' AS DOUBLE) ELSE sum(CAST(round(CASE WHEN isnan(data_used_gb) THEN 0 ELSE data_used_gb END * 100) AS BIGINT)) / 100.0 END) AS total_data_gb,
  max(usage_date) AS last_usage_date FROM silver_usage GROUP BY customer_id) u
  ON c.customer_id = u.customer_id
LEFT JOIN (SELECT customer_id, count(*) AS recharges, (CASE WHEN bool_or(isnan(net_revenue)) THEN CAST('nan' AS DOUBLE) ELSE CAST(sum(CAST(CAST(CASE WHEN isnan(net_revenue) THEN NULL ELSE net_revenue END AS VARCHAR) AS DECIMAL(38,18))) AS DOUBLE) END) AS net_revenue,
  max(recharge_day) AS last_recharge_day FROM gold_revenue GROUP BY customer_id) r
  ON c.customer_id = r.customer_id
LEFT JOIN (SELECT customer_id, count(*) AS complaints FROM silver_complaints
  GROUP BY customer_id) q ON c.customer_id = q.customer_id
