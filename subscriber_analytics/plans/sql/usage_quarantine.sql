-- standalone
WITH tagged AS (
  SELECT *, CASE WHEN customer_id IS NULL THEN 'null_customer_id'
    WHEN data_used_mb IS NULL OR data_used_mb < 0 THEN 'bad_data_used_mb'
    WHEN session_duration_min IS NULL OR session_duration_min < 0 THEN 'bad_duration' END AS reason
  FROM internet_usage),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY usage_id ORDER BY customer_id NULLS LAST,
    plan_id NULLS LAST, data_used_mb NULLS LAST, session_duration_min NULLS LAST,
    session_date NULLS LAST, network_type NULLS LAST) AS rn
  FROM tagged WHERE reason IS NULL)
SELECT usage_id, customer_id, plan_id, data_used_mb, session_duration_min, session_date,
  network_type, reason FROM tagged WHERE reason IS NOT NULL
UNION ALL
SELECT usage_id, customer_id, plan_id, data_used_mb, session_duration_min, session_date,
  network_type, 'repeated_key' FROM ranked WHERE rn > 1
