-- churn_by_device_type: appended to layers.sql
SELECT device_type, CAST(count(*) AS BIGINT) AS customers,
  CAST(sum(churn_flag) AS BIGINT) AS churned, CAST(((20000 * sum(churn_flag) + count(*)) // (2 * count(*))) / 100.0 AS DECIMAL(27,2)) AS churn_rate
FROM gold_churn GROUP BY device_type
