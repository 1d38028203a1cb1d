-- churn_summary: appended to layers.sql
SELECT CAST(count(*) AS BIGINT) AS total_customers,
  CAST(sum(churn_flag) AS BIGINT) AS churned_customers,
  CAST(((20000 * sum(churn_flag) + count(*)) // (2 * count(*))) / 100.0 AS DECIMAL(27,2)) AS churn_rate
FROM gold_churn
