-- churn_by_plan: appended to layers.sql
SELECT plan_name, CAST(count(*) AS BIGINT) AS customers,
  CAST(sum(churn_flag) AS BIGINT) AS churned
FROM gold_churn GROUP BY plan_name ORDER BY churned DESC NULLS LAST, plan_name NULLS LAST
