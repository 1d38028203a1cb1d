-- top_revenue_customers: appended to layers.sql
SELECT customer_id, first_name, last_name, (CASE WHEN bool_or(isnan(net_revenue)) THEN CAST('nan' AS DOUBLE) ELSE CAST(sum(CAST(CAST(CASE WHEN isnan(net_revenue) THEN NULL ELSE net_revenue END AS VARCHAR) AS DECIMAL(38,18))) AS DOUBLE) END) AS revenue,
  CAST(count(*) AS BIGINT) AS recharges
FROM gold_revenue GROUP BY customer_id, first_name, last_name
ORDER BY revenue DESC NULLS LAST, customer_id NULLS LAST LIMIT 10
