-- join_cohort_recharge_retention: appended to layers.sql
, cohort AS (SELECT customer_id, CAST(date_trunc('month', join_date) AS DATE) AS cohort_month
  FROM silver_customers WHERE join_date IS NOT NULL),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohort GROUP BY 1)
SELECT c.cohort_month, CAST(date_trunc('month', r.recharge_day) AS DATE) AS activity_month,
  CAST(s.cohort_size AS BIGINT) AS cohort_size,
  CAST(count(DISTINCT r.customer_id) AS BIGINT) AS paying_customers,
  CAST(count(DISTINCT r.customer_id) AS DOUBLE) / s.cohort_size AS retention
FROM gold_revenue r JOIN cohort c ON r.customer_id = c.customer_id
JOIN sizes s ON c.cohort_month = s.cohort_month
WHERE r.recharge_day IS NOT NULL GROUP BY c.cohort_month, activity_month, s.cohort_size
