-- customer_history: appended to layers.sql
, dated AS (
  SELECT *, CASE WHEN regexp_full_match(effective_date, '(?s)[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[ T].*)?')
    THEN CAST(try_strptime(substr(effective_date, 1, 10), '%Y-%m-%d') AS DATE) END AS valid_from
  FROM customer_extracts WHERE customer_id IS NOT NULL),
versions AS (
  SELECT customer_id, NULL::DATE AS valid_from, plan_id, is_active, churn_flag, device_type,
    preferred_channel FROM silver_customers
  UNION ALL
  (SELECT customer_id, valid_from, plan_id, is_active, churn_flag,
    coalesce(device_type, 'Unknown'), coalesce(preferred_channel, 'Unknown')
  FROM dated WHERE valid_from IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY customer_id, valid_from ORDER BY
    first_name NULLS LAST, last_name NULLS LAST, email NULLS LAST, gender NULLS LAST,
    age NULLS LAST, join_date NULLS LAST, is_active NULLS LAST, churn_flag NULLS LAST,
    device_type NULLS LAST, preferred_channel NULLS LAST, plan_id NULLS LAST) = 1)),
compared AS (
  SELECT *, row_number() OVER w AS place,
    (plan_id IS NOT DISTINCT FROM lag(plan_id) OVER w
     AND is_active IS NOT DISTINCT FROM lag(is_active) OVER w
     AND churn_flag IS NOT DISTINCT FROM lag(churn_flag) OVER w
     AND device_type IS NOT DISTINCT FROM lag(device_type) OVER w
     AND preferred_channel IS NOT DISTINCT FROM lag(preferred_channel) OVER w) AS same
  FROM versions WINDOW w AS (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST))
SELECT customer_id, valid_from,
  lead(valid_from) OVER later AS valid_to, lead(valid_from) OVER later IS NULL AS is_current,
  plan_id, is_active, churn_flag, device_type, preferred_channel
FROM compared WHERE place = 1 OR NOT same
WINDOW later AS (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST)
