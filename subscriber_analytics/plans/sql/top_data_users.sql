-- top_data_users: appended to layers.sql
SELECT customer_id, first_name, last_name, (CASE WHEN bool_or(isnan(data_used_gb)) THEN CAST('nan' AS DOUBLE) ELSE sum(CAST(round(CASE WHEN isnan(data_used_gb) THEN 0 ELSE data_used_gb END * 100) AS BIGINT)) / 100.0 END) AS total_data
FROM gold_usage GROUP BY customer_id, first_name, last_name
ORDER BY total_data DESC NULLS LAST, customer_id NULLS LAST LIMIT 10
