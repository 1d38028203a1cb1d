-- standalone
WITH v AS (
  SELECT 'customers' AS feed, customer_id AS k, count(*) AS copies, count(DISTINCT t) AS versions
  FROM customers t GROUP BY customer_id
  UNION ALL SELECT 'plans', plan_id, count(*), count(DISTINCT t) FROM plans t GROUP BY plan_id
  UNION ALL SELECT 'internet_usage', usage_id, count(*), count(DISTINCT t)
  FROM internet_usage t GROUP BY usage_id
  UNION ALL SELECT 'recharge', recharge_id, count(*), count(DISTINCT t)
  FROM recharge t GROUP BY recharge_id
  UNION ALL SELECT 'complaints', complaint_id, count(*), count(DISTINCT t)
  FROM complaints t GROUP BY complaint_id)
SELECT feed, k AS key_value, CAST(copies AS BIGINT) AS copies, CAST(versions AS BIGINT) AS versions
FROM v WHERE copies >= 2
