-- standalone
SELECT 'bronze_customers' AS table_name, 'customers.csv' AS source, CAST(count(*) AS BIGINT) AS row_count FROM customers
UNION ALL SELECT 'bronze_plans', 'plans.csv', count(*) FROM plans
UNION ALL SELECT 'bronze_usage', 'internet_usage.csv', count(*) FROM internet_usage
UNION ALL SELECT 'bronze_recharge', 'recharge.csv', count(*) FROM recharge
UNION ALL SELECT 'bronze_complaints', 'complaints.csv', count(*) FROM complaints
