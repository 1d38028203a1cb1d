-- sla_breach_rate_by_type: appended to layers.sql
SELECT complaint_type, CAST(count(*) AS BIGINT) AS tickets,
  CAST(count(*) FILTER (WHERE resolution_category = 'Delayed') AS BIGINT) AS delayed,
  CAST(count(*) FILTER (WHERE resolution_category = 'Delayed') AS DOUBLE) / count(*)
    AS breach_rate
FROM gold_complaints GROUP BY complaint_type
