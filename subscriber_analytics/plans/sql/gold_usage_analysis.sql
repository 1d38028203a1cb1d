-- gold_usage_analysis: appended to layers.sql
SELECT * FROM gold_usage
