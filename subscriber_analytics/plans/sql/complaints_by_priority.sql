-- complaints_by_priority: appended to layers.sql
SELECT priority, CAST(count(*) AS BIGINT) AS complaints,
  CAST(sum(resolution_days) AS DOUBLE) / count(resolution_days) AS avg_resolution_days
FROM gold_complaints GROUP BY priority
