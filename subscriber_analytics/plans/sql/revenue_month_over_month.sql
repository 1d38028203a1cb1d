-- revenue_month_over_month: appended to layers.sql
, m AS (SELECT CAST(date_trunc('month', recharge_day) AS DATE) AS month,
  (CASE WHEN bool_or(isnan(net_revenue)) THEN CAST('nan' AS DOUBLE) ELSE CAST(sum(CAST(CAST(CASE WHEN isnan(net_revenue) THEN NULL ELSE net_revenue END AS VARCHAR) AS DECIMAL(38,18))) AS DOUBLE) END) AS revenue FROM gold_revenue WHERE recharge_day IS NOT NULL GROUP BY 1)
SELECT a.month, a.revenue, b.revenue AS previous_revenue,
  CASE WHEN b.revenue <> 0 THEN 100.0 * (a.revenue - b.revenue) / b.revenue END AS growth_pct
FROM m a LEFT JOIN m b ON b.month = CAST(a.month - INTERVAL 1 MONTH AS DATE)
ORDER BY a.month
