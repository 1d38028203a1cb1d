-- churn_by_age_group: appended to layers.sql
SELECT age_group, CAST(count(*) AS BIGINT) AS customers,
  CAST(sum(churn_flag) AS BIGINT) AS churned, CAST(((20000 * sum(churn_flag) + count(*)) // (2 * count(*))) / 100.0 AS DECIMAL(27,2)) AS churn_rate
FROM (SELECT *, CASE WHEN age IS NULL THEN 'Unknown' WHEN age < 25 THEN '<25'
  WHEN age < 35 THEN '25-34' WHEN age < 45 THEN '35-44' WHEN age < 55 THEN '45-54'
  ELSE '55+' END AS age_group FROM gold_churn) GROUP BY age_group
