-- complaints_by_type: appended to layers.sql
SELECT complaint_type, CAST(count(*) AS BIGINT) AS complaints
FROM gold_complaints GROUP BY complaint_type
