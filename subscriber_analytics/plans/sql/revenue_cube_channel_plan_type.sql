-- revenue_cube_channel_plan_type: appended to layers.sql
SELECT CASE grouping(channel, plan_type) WHEN 0 THEN 'both'
  WHEN 1 THEN 'channel' WHEN 2 THEN 'plan_type' ELSE 'total' END AS "grouping",
  channel, plan_type, (CASE WHEN bool_or(isnan(net_revenue)) THEN CAST('nan' AS DOUBLE) ELSE CAST(sum(CAST(CAST(CASE WHEN isnan(net_revenue) THEN NULL ELSE net_revenue END AS VARCHAR) AS DECIMAL(38,18))) AS DOUBLE) END) AS revenue, CAST(count(*) AS BIGINT) AS recharges
FROM gold_revenue GROUP BY CUBE (channel, plan_type)
