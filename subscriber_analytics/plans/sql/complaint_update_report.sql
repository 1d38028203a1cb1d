-- complaint_update_report: appended to layers.sql
, per_ticket AS (
  SELECT complaint_id, count(DISTINCT t) AS versions,
    max(coalesce(resolution_days, 0)) - min(coalesce(resolution_days, 0)) AS extra_days
  FROM complaints t WHERE customer_id IS NOT NULL GROUP BY complaint_id)
SELECT s.complaint_type, CAST(count(*) AS BIGINT) AS tickets,
  CAST(count(*) FILTER (WHERE p.versions > 1) AS BIGINT) AS updated_tickets,
  CAST(count(*) FILTER (WHERE p.versions > 1) AS DOUBLE) / count(*) AS update_rate,
  CAST(sum(p.extra_days) FILTER (WHERE p.versions > 1) AS DOUBLE)
    / count(p.extra_days) FILTER (WHERE p.versions > 1) AS avg_extra_days
FROM silver_complaints s JOIN per_ticket p ON s.complaint_id = p.complaint_id
GROUP BY s.complaint_type
