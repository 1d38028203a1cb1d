-- gold_customer_churn_analysis: appended to layers.sql
SELECT * FROM gold_churn
