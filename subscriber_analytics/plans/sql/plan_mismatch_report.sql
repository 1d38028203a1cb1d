-- plan_mismatch_report: appended to layers.sql
SELECT 'usage' AS fact, u.usage_id AS fact_id, u.customer_id,
  u.plan_id AS fact_plan_id, c.plan_id AS current_plan_id
FROM silver_usage u JOIN silver_customers c ON u.customer_id = c.customer_id
WHERE u.plan_id IS NOT NULL AND c.plan_id IS NOT NULL AND u.plan_id <> c.plan_id
UNION ALL
SELECT 'recharge', r.recharge_id, r.customer_id, r.plan_id, c.plan_id
FROM silver_recharge r JOIN silver_customers c ON r.customer_id = c.customer_id
WHERE r.plan_id IS NOT NULL AND c.plan_id IS NOT NULL AND r.plan_id <> c.plan_id
