-- monthly_revenue_trend: appended to layers.sql
SELECT CAST(date_trunc('month', recharge_day) AS DATE) AS month,
  (CASE WHEN bool_or(isnan(net_revenue)) THEN CAST('nan' AS DOUBLE) ELSE CAST(sum(CAST(CAST(CASE WHEN isnan(net_revenue) THEN NULL ELSE net_revenue END AS VARCHAR) AS DECIMAL(38,18))) AS DOUBLE) END) AS revenue, CAST(count(*) AS BIGINT) AS recharges
FROM gold_revenue WHERE recharge_day IS NOT NULL GROUP BY 1 ORDER BY 1
