-- full_refresh: appended to layers.sql
SELECT 'bronze' AS layer, 'bronze_customers' AS table_name, CAST((SELECT count(*) FROM customers) AS BIGINT) AS row_count
UNION ALL SELECT 'bronze', 'bronze_plans', (SELECT count(*) FROM plans)
UNION ALL SELECT 'bronze', 'bronze_usage', (SELECT count(*) FROM internet_usage)
UNION ALL SELECT 'bronze', 'bronze_recharge', (SELECT count(*) FROM recharge)
UNION ALL SELECT 'bronze', 'bronze_complaints', (SELECT count(*) FROM complaints)
UNION ALL SELECT 'silver', 'silver_customers', (SELECT count(*) FROM silver_customers)
UNION ALL SELECT 'silver', 'silver_plans', (SELECT count(*) FROM silver_plans)
UNION ALL SELECT 'silver', 'silver_usage', (SELECT count(*) FROM silver_usage)
UNION ALL SELECT 'silver', 'silver_recharge', (SELECT count(*) FROM silver_recharge)
UNION ALL SELECT 'silver', 'silver_complaints', (SELECT count(*) FROM silver_complaints)
UNION ALL SELECT 'gold', 'gold_customer_churn_analysis', (SELECT count(*) FROM gold_churn)
UNION ALL SELECT 'gold', 'gold_revenue_analysis', (SELECT count(*) FROM gold_revenue)
UNION ALL SELECT 'gold', 'gold_usage_analysis', (SELECT count(*) FROM gold_usage)
UNION ALL SELECT 'gold', 'gold_complaint_analysis', (SELECT count(*) FROM gold_complaints)
