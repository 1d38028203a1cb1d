-- standalone
WITH f AS (
  SELECT 'customers' AS feed, count(*) AS n, count(*) FILTER (WHERE customer_id IS NULL) AS null_required,
    0 AS bad_value, count(DISTINCT customer_id) + max(CASE WHEN customer_id IS NULL THEN 1 ELSE 0 END) AS keys,
    count(*) FILTER (WHERE join_date IS NOT NULL AND NOT coalesce(regexp_full_match(join_date, '(?s)[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[ T].*)?') AND try_strptime(substr(join_date, 1, 10), '%Y-%m-%d') IS NOT NULL, false)) AS bad_date
  FROM customers
  UNION ALL
  SELECT 'plans', count(*), count(*) FILTER (WHERE plan_id IS NULL), 0,
    count(DISTINCT plan_id) + max(CASE WHEN plan_id IS NULL THEN 1 ELSE 0 END), 0 FROM plans
  UNION ALL
  SELECT 'internet_usage', count(*), count(*) FILTER (WHERE customer_id IS NULL),
    count(*) FILTER (WHERE data_used_mb IS NULL OR data_used_mb < 0 OR session_duration_min IS NULL OR session_duration_min < 0),
    count(DISTINCT usage_id) + max(CASE WHEN usage_id IS NULL THEN 1 ELSE 0 END),
    count(*) FILTER (WHERE session_date IS NOT NULL AND NOT coalesce(regexp_full_match(session_date, '(?s)[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[ T].*)?') AND try_strptime(substr(session_date, 1, 10), '%Y-%m-%d') IS NOT NULL, false))
  FROM internet_usage
  UNION ALL
  SELECT 'recharge', count(*), count(*) FILTER (WHERE customer_id IS NULL),
    count(*) FILTER (WHERE amount IS NULL OR amount <= 0),
    count(DISTINCT recharge_id) + max(CASE WHEN recharge_id IS NULL THEN 1 ELSE 0 END),
    count(*) FILTER (WHERE recharge_date IS NOT NULL AND NOT coalesce(regexp_full_match(recharge_date, '(?s)[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[ T].*)?') AND try_strptime(substr(recharge_date, 1, 10), '%Y-%m-%d') IS NOT NULL, false))
  FROM recharge
  UNION ALL
  SELECT 'complaints', count(*), count(*) FILTER (WHERE customer_id IS NULL), 0,
    count(DISTINCT complaint_id) + max(CASE WHEN complaint_id IS NULL THEN 1 ELSE 0 END),
    count(*) FILTER (WHERE complaint_date IS NOT NULL AND NOT coalesce(regexp_full_match(complaint_date, '(?s)[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[ T].*)?') AND try_strptime(substr(complaint_date, 1, 10), '%Y-%m-%d') IS NOT NULL, false))
  FROM complaints)
SELECT feed, rule, CAST(v AS BIGINT) AS violating_rows FROM (
  SELECT feed, 'null_required' AS rule, null_required AS v FROM f
  UNION ALL SELECT feed, 'bad_value', bad_value FROM f
  UNION ALL SELECT feed, 'repeated_key', n - keys FROM f
  UNION ALL SELECT feed, 'bad_date', bad_date FROM f)
