-- customer_value_segments: appended to layers.sql
, per_customer AS (
  SELECT r.customer_id, CAST(sum(CAST(CAST(net_revenue AS VARCHAR) AS DECIMAL(38,18))) AS DOUBLE) AS net_revenue,
    count(DISTINCT date_trunc('month', r.recharge_day)) AS paying_months
  FROM silver_recharge r JOIN silver_customers c ON r.customer_id = c.customer_id
  WHERE r.status = 'SUCCESS'
  GROUP BY r.customer_id)
SELECT customer_id, net_revenue, CAST(paying_months AS BIGINT) AS paying_months,
  net_revenue / greatest(paying_months, 1) AS monthly_revenue,
  CASE WHEN net_revenue / greatest(paying_months, 1) < 200 THEN 'Low Value'
       WHEN net_revenue / greatest(paying_months, 1) < 700 THEN 'Medium Value' ELSE 'High Value' END
    AS value_band
FROM per_customer
