-- repeat_complainers: appended to layers.sql
SELECT customer_id, CAST(count(*) AS BIGINT) AS complaints,
  CAST(count(DISTINCT complaint_type) AS BIGINT) AS distinct_types,
  min(complaint_day) AS first_day, max(complaint_day) AS last_day,
  CAST(count(*) FILTER (WHERE status = 'OPEN') AS BIGINT) AS open_now
FROM silver_complaints GROUP BY customer_id HAVING count(*) >= 3
