-- standalone
WITH d AS (
  SELECT 'customers' AS feed, join_date AS t FROM customers
  UNION ALL SELECT 'internet_usage', session_date FROM internet_usage
  UNION ALL SELECT 'recharge', recharge_date FROM recharge
  UNION ALL SELECT 'complaints', complaint_date FROM complaints)
SELECT feed, regexp_replace(t, '[0-9]', '9', 'g') AS shape, CAST(count(*) AS BIGINT) AS rows
FROM d WHERE t IS NOT NULL AND NOT (regexp_full_match(t, '(?s)[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[ T].*)?')
  AND try_strptime(substr(t, 1, 10), '%Y-%m-%d') IS NOT NULL)
GROUP BY 1, 2
