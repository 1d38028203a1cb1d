-- churn_by_complaint_count: appended to layers.sql
SELECT complaint_band, CAST(count(*) AS BIGINT) AS customers,
  CAST(sum(churn_flag) AS BIGINT) AS churned, CAST(((20000 * sum(churn_flag) + count(*)) // (2 * count(*))) / 100.0 AS DECIMAL(27,2)) AS churn_rate
FROM (SELECT g.churn_flag, CASE WHEN coalesce(n, 0) <= 0 THEN '0' WHEN n <= 1 THEN '1'
  WHEN n <= 2 THEN '2' ELSE '3+' END AS complaint_band
  FROM gold_churn g LEFT JOIN (SELECT customer_id, count(*) AS n FROM silver_complaints
  GROUP BY customer_id) q ON g.customer_id = q.customer_id)
GROUP BY complaint_band
