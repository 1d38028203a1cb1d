-- complaint_kpis: appended to layers.sql
SELECT CAST(count(*) AS BIGINT) AS total_complaints,
  CAST(count(*) FILTER (WHERE status = 'OPEN') AS BIGINT) AS open_complaints,
  CAST(count(*) FILTER (WHERE status = 'CLOSED') AS BIGINT) AS closed_complaints,
  CAST(sum(resolution_days) AS DOUBLE) / count(resolution_days) AS avg_resolution_days,
  CAST(sum(resolution_days) FILTER (WHERE status = 'CLOSED') AS DOUBLE)
    / count(resolution_days) FILTER (WHERE status = 'CLOSED') AS avg_resolution_days_closed
FROM gold_complaints
