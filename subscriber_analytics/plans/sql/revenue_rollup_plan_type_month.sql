-- revenue_rollup_plan_type_month: appended to layers.sql
SELECT CAST(CASE grouping(plan_type, month) WHEN 0 THEN 0
  WHEN 1 THEN 1 ELSE 2 END AS INTEGER) AS level, plan_type, month,
  (CASE WHEN bool_or(isnan(net_revenue)) THEN CAST('nan' AS DOUBLE) ELSE CAST(sum(CAST(CAST(CASE WHEN isnan(net_revenue) THEN NULL ELSE net_revenue END AS VARCHAR) AS DECIMAL(38,18))) AS DOUBLE) END) AS revenue, CAST(count(*) AS BIGINT) AS recharges
FROM (SELECT plan_type, CAST(date_trunc('month', recharge_day) AS DATE) AS month, net_revenue FROM gold_revenue)
GROUP BY ROLLUP (plan_type, month)
