-- plan_performance: appended to layers.sql
SELECT p.plan_id, p.plan_name, p.plan_type, p.monthly_price, p.price_category, p.network_category,
  CAST(coalesce(c.n, 0) AS BIGINT) AS current_customers, CAST(c.churned AS BIGINT) AS churned_customers,
  CAST(coalesce(r.n, 0) AS BIGINT) AS paid_recharges, coalesce(r.revenue, 0.0) AS paid_revenue,
  CAST(coalesce(u.n, 0) AS BIGINT) AS billed_sessions, coalesce(u.gb, 0.0) AS billed_data_gb
FROM silver_plans p
LEFT JOIN (SELECT plan_id, count(*) AS n, sum(churn_flag) AS churned FROM silver_customers
  GROUP BY plan_id) c ON p.plan_id = c.plan_id
LEFT JOIN (SELECT plan_id, count(*) AS n, (CASE WHEN bool_or(isnan(net_revenue)) THEN CAST('nan' AS DOUBLE) ELSE CAST(sum(CAST(CAST(CASE WHEN isnan(net_revenue) THEN NULL ELSE net_revenue END AS VARCHAR) AS DECIMAL(38,18))) AS DOUBLE) END) AS revenue FROM silver_recharge
  WHERE status = 'SUCCESS' GROUP BY plan_id) r ON p.plan_id = r.plan_id
LEFT JOIN (SELECT plan_id, count(*) AS n, (CASE WHEN bool_or(isnan(data_used_gb)) THEN CAST('nan' AS DOUBLE) ELSE sum(CAST(round(CASE WHEN isnan(data_used_gb) THEN 0 ELSE data_used_gb END * 100) AS BIGINT)) / 100.0 END) AS gb FROM silver_usage GROUP BY plan_id) u
  ON p.plan_id = u.plan_id
