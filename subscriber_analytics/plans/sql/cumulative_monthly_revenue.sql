-- cumulative_monthly_revenue: appended to layers.sql
, monthly AS (
  SELECT CAST(date_trunc('month', recharge_day) AS DATE) AS month,
    sum(CAST(CAST(net_revenue AS VARCHAR) AS DECIMAL(38,18))) AS exact
  FROM gold_revenue WHERE recharge_day IS NOT NULL GROUP BY 1)
SELECT month, CAST(exact AS DOUBLE) AS revenue,
  CAST(sum(exact) OVER (ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
    AS DOUBLE) AS cumulative_revenue
FROM monthly ORDER BY month
