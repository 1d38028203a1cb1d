-- complaints_by_performance: appended to layers.sql
SELECT service_performance, CAST(count(*) AS BIGINT) AS complaints
FROM gold_complaints GROUP BY service_performance
