-- monthly_churn_rate: appended to layers.sql
, left_on AS (
  SELECT customer_id, max(CASE WHEN regexp_full_match(churn_date, '(?s)[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[ T].*)?')
    THEN CAST(try_strptime(substr(churn_date, 1, 10), '%Y-%m-%d') AS DATE) END) AS day
  FROM churn_dates GROUP BY customer_id),
base AS (
  SELECT join_date, CASE WHEN churn_flag = 1 THEN day END AS leave_day
  FROM silver_customers LEFT JOIN left_on USING (customer_id)
  WHERE join_date IS NOT NULL AND (churn_flag IS DISTINCT FROM 1 OR day >= join_date)),
months AS (
  SELECT CAST(unnest(generate_series(date_trunc('month', min(leave_day)),
    date_trunc('month', max(leave_day)), INTERVAL 1 MONTH)) AS DATE) AS month FROM base),
counted AS (
  SELECT month,
    count(*) FILTER (WHERE join_date < month AND (leave_day IS NULL OR leave_day >= month)) AS opening,
    count(*) FILTER (WHERE date_trunc('month', join_date) = month) AS joined,
    count(*) FILTER (WHERE date_trunc('month', leave_day) = month) AS leavers
  FROM months CROSS JOIN base GROUP BY month)
SELECT month, opening, joined, leavers, opening + joined - leavers AS closing,
  CASE WHEN opening > 0 THEN CAST(CAST((20000 * leavers + opening) // (2 * opening) AS DECIMAL(20,0))
    * 0.01 AS DECIMAL(27,2)) END AS churn_rate
FROM counted ORDER BY month
