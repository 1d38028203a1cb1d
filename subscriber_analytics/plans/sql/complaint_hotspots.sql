-- complaint_hotspots: appended to layers.sql
, links AS (
  SELECT usage_id, min(tower_id) AS tower_id FROM session_towers
  WHERE usage_id IS NOT NULL GROUP BY usage_id),
tower AS (
  SELECT * FROM towers WHERE tower_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY tower_id ORDER BY
    location_id NULLS LAST, tower_type NULLS LAST, latitude NULLS LAST, longitude NULLS LAST,
    installed_date NULLS LAST, status NULLS LAST, capacity_mbps NULLS LAST) = 1),
served AS (
  SELECT u.usage_id, u.customer_id, u.usage_date, l.tower_id FROM silver_usage u
  JOIN links l ON u.usage_id = l.usage_id JOIN tower t ON l.tower_id = t.tower_id),
traced AS (
  SELECT q.complaint_id, q.customer_id, q.complaint_type,
    arg_max(s.tower_id, (s.usage_date, s.usage_id)) AS tower_id
  FROM silver_complaints q LEFT JOIN served s
    ON q.customer_id = s.customer_id AND s.usage_date <= q.complaint_day
  WHERE q.complaint_day IS NOT NULL GROUP BY ALL),
traffic AS (SELECT tower_id, count(*) AS tower_sessions FROM served GROUP BY tower_id)
SELECT t.tower_id, complaint_type, CAST(count(*) AS BIGINT) AS complaints,
  CAST(count(DISTINCT customer_id) AS BIGINT) AS subscribers,
  CAST(any_value(tower_sessions) AS BIGINT) AS tower_sessions,
  1000.0::DOUBLE * count(*) / any_value(tower_sessions) AS complaints_per_1000_sessions
FROM traced t LEFT JOIN traffic f ON t.tower_id = f.tower_id GROUP BY t.tower_id, complaint_type
