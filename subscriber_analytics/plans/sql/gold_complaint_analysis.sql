-- gold_complaint_analysis: appended to layers.sql
SELECT * FROM gold_complaints
