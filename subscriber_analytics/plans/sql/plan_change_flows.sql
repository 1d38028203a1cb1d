-- plan_change_flows: appended to layers.sql
, ordered AS (
  SELECT customer_id, recharge_day, plan_id,
    lag(plan_id) OVER (PARTITION BY customer_id ORDER BY recharge_day, recharge_id) AS from_plan_id
  FROM silver_recharge
  WHERE status = 'SUCCESS' AND recharge_day IS NOT NULL AND plan_id IS NOT NULL)
SELECT from_plan_id, plan_id AS to_plan_id, CAST(date_trunc('month', recharge_day) AS DATE) AS month,
  CAST(count(*) AS BIGINT) AS moves, CAST(count(DISTINCT customer_id) AS BIGINT) AS customers
FROM ordered WHERE from_plan_id IS NOT NULL AND from_plan_id <> plan_id
GROUP BY 1, 2, 3
