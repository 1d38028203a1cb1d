-- churned_with_recent_usage: appended to layers.sql
, last_day AS (SELECT max(usage_date) - 30 AS since FROM silver_usage),
recent AS (
  SELECT u.customer_id, u.usage_date, u.data_used_gb, u.usage_date > (SELECT since FROM last_day) AS is_recent
  FROM silver_usage u JOIN silver_customers c ON u.customer_id = c.customer_id
  WHERE c.churn_flag = 1 AND u.usage_date IS NOT NULL)
SELECT customer_id,
  CAST(count(*) FILTER (WHERE is_recent) AS BIGINT) AS recent_sessions,
  CASE WHEN bool_or(is_recent AND isnan(data_used_gb)) THEN CAST('nan' AS DOUBLE)
    ELSE sum(CAST(round(CASE WHEN isnan(data_used_gb) THEN 0 ELSE data_used_gb END * 100) AS BIGINT))
      FILTER (WHERE is_recent) / 100.0 END AS recent_data_gb,
  max(usage_date) AS last_usage_date
FROM recent GROUP BY customer_id HAVING count(*) FILTER (WHERE is_recent) > 0
