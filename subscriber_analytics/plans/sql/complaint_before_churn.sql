-- complaint_before_churn: appended to layers.sql
, leavers AS (
  SELECT c.customer_id, max(CASE WHEN regexp_full_match(churn_date, '(?s)[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[ T].*)?')
    THEN CAST(try_strptime(substr(churn_date, 1, 10), '%Y-%m-%d') AS DATE) END) AS leave_day
  FROM silver_customers c JOIN churn_dates d ON c.customer_id = d.customer_id
  WHERE churn_flag = 1 GROUP BY c.customer_id HAVING leave_day IS NOT NULL)
SELECT complaint_type,
  CAST(date_diff('month', complaint_day, leave_day) AS INTEGER) AS months_before,
  CAST(count(*) AS BIGINT) AS complaints,
  CAST(count(DISTINCT s.customer_id) AS BIGINT) AS subscribers,
  CAST(count(DISTINCT s.customer_id) AS DOUBLE) / (SELECT count(*) FROM leavers) AS leaver_share
FROM silver_complaints s JOIN leavers l ON s.customer_id = l.customer_id
WHERE complaint_day <= leave_day GROUP BY ALL
