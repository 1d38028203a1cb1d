-- lapsed_plan_usage: appended to layers.sql
, payments AS (
  SELECT r.customer_id, recharge_day, coalesce(validity_days, 0) AS days
  FROM silver_recharge r LEFT JOIN silver_plans p ON r.plan_id = p.plan_id
  WHERE status = 'SUCCESS' AND recharge_day IS NOT NULL),
days AS (
  SELECT u.customer_id, usage_date, count(*) AS sessions,
    sum(CASE WHEN NOT isnan(data_used_gb) THEN CAST(round(data_used_gb * 100) AS BIGINT) END) AS hundredths
  FROM silver_usage u JOIN silver_plans p ON u.plan_id = p.plan_id
  WHERE plan_type = 'Prepaid' AND usage_date IS NOT NULL GROUP BY ALL)
SELECT customer_id, CAST(sum(sessions) AS BIGINT) AS uncovered_sessions,
  coalesce(sum(hundredths), 0) / 100.0::DOUBLE AS uncovered_gb,
  min(usage_date) AS first_day, max(usage_date) AS last_day
FROM days d
WHERE usage_date >= (SELECT min(recharge_day) FROM payments p WHERE p.customer_id = d.customer_id)
  AND NOT EXISTS (SELECT 1 FROM payments p WHERE p.customer_id = d.customer_id
    AND recharge_day <= usage_date AND usage_date < recharge_day + CAST(days AS INTEGER))
GROUP BY customer_id
