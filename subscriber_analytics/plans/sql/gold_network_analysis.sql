-- gold_network_analysis: appended to layers.sql
, links AS (
  SELECT usage_id, min(tower_id) AS tower_id FROM session_towers
  WHERE usage_id IS NOT NULL GROUP BY usage_id),
tower AS (
  SELECT * FROM towers WHERE tower_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY tower_id ORDER BY
    location_id NULLS LAST, tower_type NULLS LAST, latitude NULLS LAST, longitude NULLS LAST,
    installed_date NULLS LAST, status NULLS LAST, capacity_mbps NULLS LAST) = 1),
place AS (
  SELECT * FROM locations WHERE location_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY
    city NULLS LAST, state NULLS LAST, zone NULLS LAST, pincode NULLS LAST,
    region_type NULLS LAST) = 1),
network AS (
  SELECT u.usage_id, u.customer_id, u.data_used_gb, u.session_duration_min, u.network_type,
    u.usage_date, l.tower_id, upper(trim(t.tower_type, ' ')) AS tower_type,
    upper(trim(t.status, ' ')) AS tower_status, t.capacity_mbps, t.location_id,
    array_to_string(list_transform(string_split(lower(trim(p.city, ' ')), ' '),
      lambda w: concat(upper(w[1:1]), w[2:])), ' ') AS city,
    array_to_string(list_transform(string_split(lower(trim(p.state, ' ')), ' '),
      lambda w: concat(upper(w[1:1]), w[2:])), ' ') AS state,
    array_to_string(list_transform(string_split(lower(trim(p.zone, ' ')), ' '),
      lambda w: concat(upper(w[1:1]), w[2:])), ' ') AS zone, p.region_type
  FROM silver_usage u LEFT JOIN links l ON u.usage_id = l.usage_id
  LEFT JOIN tower t ON l.tower_id = t.tower_id
  LEFT JOIN place p ON t.location_id = p.location_id)
SELECT * FROM network
