-- orphan_fact_report: appended to layers.sql
SELECT 'usage' AS fact, 'unknown_customer' AS kind,
  CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT customer_id) AS BIGINT) AS distinct_ids
FROM silver_usage WHERE customer_id NOT IN (SELECT customer_id FROM silver_customers)
UNION ALL
SELECT 'usage', 'unknown_plan', count(*), count(DISTINCT plan_id) FROM silver_usage
WHERE plan_id IS NULL OR plan_id NOT IN (SELECT plan_id FROM silver_plans)
UNION ALL
SELECT 'recharge', 'unknown_customer', count(*), count(DISTINCT customer_id)
FROM silver_recharge WHERE customer_id NOT IN (SELECT customer_id FROM silver_customers)
UNION ALL
SELECT 'recharge', 'unknown_plan', count(*), count(DISTINCT plan_id) FROM silver_recharge
WHERE plan_id IS NULL OR plan_id NOT IN (SELECT plan_id FROM silver_plans)
UNION ALL
SELECT 'complaints', 'unknown_customer', count(*), count(DISTINCT customer_id)
FROM silver_complaints WHERE customer_id NOT IN (SELECT customer_id FROM silver_customers)
