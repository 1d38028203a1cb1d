-- customer_data_rank_in_plan: appended to layers.sql
SELECT customer_id, plan_id, total_data_gb,
  CAST(rank() OVER (PARTITION BY plan_id ORDER BY total_data_gb DESC) AS INTEGER) AS rank_in_plan,
  CAST(count(*) OVER (PARTITION BY plan_id) AS BIGINT) AS plan_customers
FROM (SELECT u.customer_id, c.plan_id, (CASE WHEN bool_or(isnan(u.data_used_gb)) THEN CAST('nan' AS DOUBLE) ELSE sum(CAST(round(CASE WHEN isnan(u.data_used_gb) THEN 0 ELSE u.data_used_gb END * 100) AS BIGINT)) / 100.0 END) AS total_data_gb
  FROM silver_usage u JOIN silver_customers c ON u.customer_id = c.customer_id
  GROUP BY u.customer_id, c.plan_id)
