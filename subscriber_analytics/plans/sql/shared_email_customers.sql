-- shared_email_customers: appended to layers.sql
SELECT email, CAST(count(DISTINCT customer_id) AS BIGINT) AS customers,
  min(customer_id) AS first_customer_id
FROM silver_customers WHERE email IS NOT NULL GROUP BY email
HAVING count(DISTINCT customer_id) >= 2
