-- daily_revenue_stream: appended to layers.sql
SELECT recharge_day, CAST(count(*) AS BIGINT) AS recharges,
  (CASE WHEN bool_or(isnan(net_revenue)) THEN CAST('nan' AS DOUBLE) ELSE CAST(sum(CAST(CAST(CASE WHEN isnan(net_revenue) THEN NULL ELSE net_revenue END AS VARCHAR) AS DECIMAL(38,18))) AS DOUBLE) END) AS revenue, (CASE WHEN bool_or(isnan(amount)) THEN CAST('nan' AS DOUBLE) ELSE CAST(sum(CAST(CAST(CASE WHEN isnan(amount) THEN NULL ELSE amount END AS VARCHAR) AS DECIMAL(38,18))) AS DOUBLE) END) AS gross_amount, (CASE WHEN bool_or(isnan(cashback)) THEN CAST('nan' AS DOUBLE) ELSE CAST(sum(CAST(CAST(CASE WHEN isnan(cashback) THEN NULL ELSE cashback END AS VARCHAR) AS DECIMAL(38,18))) AS DOUBLE) END) AS cashback
FROM gold_revenue WHERE recharge_day IS NOT NULL GROUP BY recharge_day
