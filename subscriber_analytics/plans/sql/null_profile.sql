-- standalone
SELECT 'customers' AS table_name, 'customer_id' AS column_name, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS null_count,
  CAST(count(*) FILTER (WHERE customer_id IS NULL) AS DOUBLE) / count(*) AS null_fraction FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'first_name' AS column_name, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE first_name IS NULL) AS BIGINT) AS null_count,
  CAST(count(*) FILTER (WHERE first_name IS NULL) AS DOUBLE) / count(*) AS null_fraction FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'last_name' AS column_name, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE last_name IS NULL) AS BIGINT) AS null_count,
  CAST(count(*) FILTER (WHERE last_name IS NULL) AS DOUBLE) / count(*) AS null_fraction FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'email' AS column_name, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE email IS NULL) AS BIGINT) AS null_count,
  CAST(count(*) FILTER (WHERE email IS NULL) AS DOUBLE) / count(*) AS null_fraction FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'gender' AS column_name, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE gender IS NULL) AS BIGINT) AS null_count,
  CAST(count(*) FILTER (WHERE gender IS NULL) AS DOUBLE) / count(*) AS null_fraction FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'age' AS column_name, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE age IS NULL) AS BIGINT) AS null_count,
  CAST(count(*) FILTER (WHERE age IS NULL) AS DOUBLE) / count(*) AS null_fraction FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'join_date' AS column_name, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE join_date IS NULL) AS BIGINT) AS null_count,
  CAST(count(*) FILTER (WHERE join_date IS NULL) AS DOUBLE) / count(*) AS null_fraction FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'is_active' AS column_name, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE is_active IS NULL) AS BIGINT) AS null_count,
  CAST(count(*) FILTER (WHERE is_active IS NULL) AS DOUBLE) / count(*) AS null_fraction FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'churn_flag' AS column_name, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE churn_flag IS NULL) AS BIGINT) AS null_count,
  CAST(count(*) FILTER (WHERE churn_flag IS NULL) AS DOUBLE) / count(*) AS null_fraction FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'device_type' AS column_name, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE device_type IS NULL) AS BIGINT) AS null_count,
  CAST(count(*) FILTER (WHERE device_type IS NULL) AS DOUBLE) / count(*) AS null_fraction FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'preferred_channel' AS column_name, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE preferred_channel IS NULL) AS BIGINT) AS null_count,
  CAST(count(*) FILTER (WHERE preferred_channel IS NULL) AS DOUBLE) / count(*) AS null_fraction FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'plan_id' AS column_name, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE plan_id IS NULL) AS BIGINT) AS null_count,
  CAST(count(*) FILTER (WHERE plan_id IS NULL) AS DOUBLE) / count(*) AS null_fraction FROM customers
UNION ALL
SELECT 'plans' AS table_name, 'plan_id' AS column_name, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE plan_id IS NULL) AS BIGINT) AS null_count,
  CAST(count(*) FILTER (WHERE plan_id IS NULL) AS DOUBLE) / count(*) AS null_fraction FROM plans
UNION ALL
SELECT 'plans' AS table_name, 'plan_name' AS column_name, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE plan_name IS NULL) AS BIGINT) AS null_count,
  CAST(count(*) FILTER (WHERE plan_name IS NULL) AS DOUBLE) / count(*) AS null_fraction FROM plans
UNION ALL
SELECT 'plans' AS table_name, 'plan_type' AS column_name, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE plan_type IS NULL) AS BIGINT) AS null_count,
  CAST(count(*) FILTER (WHERE plan_type IS NULL) AS DOUBLE) / count(*) AS null_fraction FROM plans
UNION ALL
SELECT 'plans' AS table_name, 'monthly_price' AS column_name, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE monthly_price IS NULL) AS BIGINT) AS null_count,
  CAST(count(*) FILTER (WHERE monthly_price IS NULL) AS DOUBLE) / count(*) AS null_fraction FROM plans
UNION ALL
SELECT 'plans' AS table_name, 'data_quota_gb' AS column_name, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE data_quota_gb IS NULL) AS BIGINT) AS null_count,
  CAST(count(*) FILTER (WHERE data_quota_gb IS NULL) AS DOUBLE) / count(*) AS null_fraction FROM plans
UNION ALL
SELECT 'plans' AS table_name, 'voice_minutes' AS column_name, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE voice_minutes IS NULL) AS BIGINT) AS null_count,
  CAST(count(*) FILTER (WHERE voice_minutes IS NULL) AS DOUBLE) / count(*) AS null_fraction FROM plans
UNION ALL
SELECT 'plans' AS table_name, 'sms_per_day' AS column_name, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE sms_per_day IS NULL) AS BIGINT) AS null_count,
  CAST(count(*) FILTER (WHERE sms_per_day IS NULL) AS DOUBLE) / count(*) AS null_fraction FROM plans
UNION ALL
SELECT 'plans' AS table_name, 'validity_days' AS column_name, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE validity_days IS NULL) AS BIGINT) AS null_count,
  CAST(count(*) FILTER (WHERE validity_days IS NULL) AS DOUBLE) / count(*) AS null_fraction FROM plans
UNION ALL
SELECT 'plans' AS table_name, 'is_5g_enabled' AS column_name, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE is_5g_enabled IS NULL) AS BIGINT) AS null_count,
  CAST(count(*) FILTER (WHERE is_5g_enabled IS NULL) AS DOUBLE) / count(*) AS null_fraction FROM plans
UNION ALL
SELECT 'internet_usage' AS table_name, 'usage_id' AS column_name, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE usage_id IS NULL) AS BIGINT) AS null_count,
  CAST(count(*) FILTER (WHERE usage_id IS NULL) AS DOUBLE) / count(*) AS null_fraction FROM internet_usage
UNION ALL
SELECT 'internet_usage' AS table_name, 'customer_id' AS column_name, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS null_count,
  CAST(count(*) FILTER (WHERE customer_id IS NULL) AS DOUBLE) / count(*) AS null_fraction FROM internet_usage
UNION ALL
SELECT 'internet_usage' AS table_name, 'plan_id' AS column_name, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE plan_id IS NULL) AS BIGINT) AS null_count,
  CAST(count(*) FILTER (WHERE plan_id IS NULL) AS DOUBLE) / count(*) AS null_fraction FROM internet_usage
UNION ALL
SELECT 'internet_usage' AS table_name, 'data_used_mb' AS column_name, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE data_used_mb IS NULL) AS BIGINT) AS null_count,
  CAST(count(*) FILTER (WHERE data_used_mb IS NULL) AS DOUBLE) / count(*) AS null_fraction FROM internet_usage
UNION ALL
SELECT 'internet_usage' AS table_name, 'session_duration_min' AS column_name, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE session_duration_min IS NULL) AS BIGINT) AS null_count,
  CAST(count(*) FILTER (WHERE session_duration_min IS NULL) AS DOUBLE) / count(*) AS null_fraction FROM internet_usage
UNION ALL
SELECT 'internet_usage' AS table_name, 'session_date' AS column_name, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE session_date IS NULL) AS BIGINT) AS null_count,
  CAST(count(*) FILTER (WHERE session_date IS NULL) AS DOUBLE) / count(*) AS null_fraction FROM internet_usage
UNION ALL
SELECT 'internet_usage' AS table_name, 'network_type' AS column_name, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE network_type IS NULL) AS BIGINT) AS null_count,
  CAST(count(*) FILTER (WHERE network_type IS NULL) AS DOUBLE) / count(*) AS null_fraction FROM internet_usage
UNION ALL
SELECT 'recharge' AS table_name, 'recharge_id' AS column_name, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE recharge_id IS NULL) AS BIGINT) AS null_count,
  CAST(count(*) FILTER (WHERE recharge_id IS NULL) AS DOUBLE) / count(*) AS null_fraction FROM recharge
UNION ALL
SELECT 'recharge' AS table_name, 'customer_id' AS column_name, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS null_count,
  CAST(count(*) FILTER (WHERE customer_id IS NULL) AS DOUBLE) / count(*) AS null_fraction FROM recharge
UNION ALL
SELECT 'recharge' AS table_name, 'plan_id' AS column_name, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE plan_id IS NULL) AS BIGINT) AS null_count,
  CAST(count(*) FILTER (WHERE plan_id IS NULL) AS DOUBLE) / count(*) AS null_fraction FROM recharge
UNION ALL
SELECT 'recharge' AS table_name, 'amount' AS column_name, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE amount IS NULL) AS BIGINT) AS null_count,
  CAST(count(*) FILTER (WHERE amount IS NULL) AS DOUBLE) / count(*) AS null_fraction FROM recharge
UNION ALL
SELECT 'recharge' AS table_name, 'cashback' AS column_name, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE cashback IS NULL) AS BIGINT) AS null_count,
  CAST(count(*) FILTER (WHERE cashback IS NULL) AS DOUBLE) / count(*) AS null_fraction FROM recharge
UNION ALL
SELECT 'recharge' AS table_name, 'channel' AS column_name, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE channel IS NULL) AS BIGINT) AS null_count,
  CAST(count(*) FILTER (WHERE channel IS NULL) AS DOUBLE) / count(*) AS null_fraction FROM recharge
UNION ALL
SELECT 'recharge' AS table_name, 'status' AS column_name, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE status IS NULL) AS BIGINT) AS null_count,
  CAST(count(*) FILTER (WHERE status IS NULL) AS DOUBLE) / count(*) AS null_fraction FROM recharge
UNION ALL
SELECT 'recharge' AS table_name, 'recharge_date' AS column_name, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE recharge_date IS NULL) AS BIGINT) AS null_count,
  CAST(count(*) FILTER (WHERE recharge_date IS NULL) AS DOUBLE) / count(*) AS null_fraction FROM recharge
UNION ALL
SELECT 'complaints' AS table_name, 'complaint_id' AS column_name, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE complaint_id IS NULL) AS BIGINT) AS null_count,
  CAST(count(*) FILTER (WHERE complaint_id IS NULL) AS DOUBLE) / count(*) AS null_fraction FROM complaints
UNION ALL
SELECT 'complaints' AS table_name, 'customer_id' AS column_name, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS null_count,
  CAST(count(*) FILTER (WHERE customer_id IS NULL) AS DOUBLE) / count(*) AS null_fraction FROM complaints
UNION ALL
SELECT 'complaints' AS table_name, 'complaint_type' AS column_name, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE complaint_type IS NULL) AS BIGINT) AS null_count,
  CAST(count(*) FILTER (WHERE complaint_type IS NULL) AS DOUBLE) / count(*) AS null_fraction FROM complaints
UNION ALL
SELECT 'complaints' AS table_name, 'status' AS column_name, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE status IS NULL) AS BIGINT) AS null_count,
  CAST(count(*) FILTER (WHERE status IS NULL) AS DOUBLE) / count(*) AS null_fraction FROM complaints
UNION ALL
SELECT 'complaints' AS table_name, 'priority' AS column_name, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE priority IS NULL) AS BIGINT) AS null_count,
  CAST(count(*) FILTER (WHERE priority IS NULL) AS DOUBLE) / count(*) AS null_fraction FROM complaints
UNION ALL
SELECT 'complaints' AS table_name, 'resolution_days' AS column_name, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE resolution_days IS NULL) AS BIGINT) AS null_count,
  CAST(count(*) FILTER (WHERE resolution_days IS NULL) AS DOUBLE) / count(*) AS null_fraction FROM complaints
UNION ALL
SELECT 'complaints' AS table_name, 'complaint_date' AS column_name, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE complaint_date IS NULL) AS BIGINT) AS null_count,
  CAST(count(*) FILTER (WHERE complaint_date IS NULL) AS DOUBLE) / count(*) AS null_fraction FROM complaints
UNION ALL
SELECT 'complaints' AS table_name, 'remarks' AS column_name, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE remarks IS NULL) AS BIGINT) AS null_count,
  CAST(count(*) FILTER (WHERE remarks IS NULL) AS DOUBLE) / count(*) AS null_fraction FROM complaints
