-- Silver and gold layers restated in DuckDB SQL over the raw feed tables, for checking the
-- Spark jobs with an independent engine. Each check appends one SELECT to these CTEs.
WITH
c_kept AS (
  SELECT * FROM customers WHERE customer_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY
    first_name NULLS LAST, last_name NULLS LAST, email NULLS LAST, gender NULLS LAST,
    age NULLS LAST, join_date NULLS LAST, is_active NULLS LAST, churn_flag NULLS LAST,
    device_type NULLS LAST, preferred_channel NULLS LAST, plan_id NULLS LAST) = 1
),
silver_customers AS (
  SELECT customer_id,
    array_to_string(list_transform(string_split(lower(trim(first_name, ' ')), ' '),
      lambda w: concat(upper(w[1:1]), w[2:])), ' ') AS first_name,
    array_to_string(list_transform(string_split(lower(trim(last_name, ' ')), ' '),
      lambda w: concat(upper(w[1:1]), w[2:])), ' ') AS last_name,
    lower(trim(email, ' ')) AS email,
    coalesce(gender, 'Unknown') AS gender,
    age,
    CASE WHEN regexp_full_match(join_date, '(?s)[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[ T].*)?')
         THEN CAST(try_strptime(substr(join_date, 1, 10), '%Y-%m-%d') AS DATE) END AS join_date,
    is_active, churn_flag,
    coalesce(device_type, 'Unknown') AS device_type,
    coalesce(preferred_channel, 'Unknown') AS preferred_channel,
    plan_id,
    CASE WHEN churn_flag = 1 THEN 'Churned' ELSE 'Active' END AS customer_status
  FROM c_kept
),
p_kept AS (
  SELECT * FROM plans WHERE plan_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY plan_id ORDER BY
    plan_name NULLS LAST, plan_type NULLS LAST, monthly_price NULLS LAST,
    data_quota_gb NULLS LAST, voice_minutes NULLS LAST, sms_per_day NULLS LAST,
    validity_days NULLS LAST, is_5g_enabled NULLS LAST) = 1
),
p_filled AS (
  SELECT plan_id,
    array_to_string(list_transform(string_split(lower(trim(plan_name, ' ')), ' '),
      lambda w: concat(upper(w[1:1]), w[2:])), ' ') AS plan_name,
    array_to_string(list_transform(string_split(lower(trim(plan_type, ' ')), ' '),
      lambda w: concat(upper(w[1:1]), w[2:])), ' ') AS plan_type,
    CASE WHEN monthly_price IS NULL OR isnan(monthly_price) THEN 0.0 ELSE monthly_price END
      AS monthly_price,
    CASE WHEN data_quota_gb IS NULL OR isnan(data_quota_gb) THEN 0.0 ELSE data_quota_gb END
      AS data_quota_gb,
    coalesce(voice_minutes, '0') AS voice_minutes,
    coalesce(sms_per_day, '0') AS sms_per_day,
    coalesce(validity_days, 0) AS validity_days,
    is_5g_enabled
  FROM p_kept
),
silver_plans AS (
  SELECT *,
    CASE WHEN monthly_price < 300 THEN 'Low' WHEN monthly_price < 700 THEN 'Medium'
         ELSE 'Premium' END AS price_category,
    CASE WHEN is_5g_enabled THEN '5G' ELSE '4G' END AS network_category
  FROM p_filled
),
u_kept AS (
  SELECT * FROM internet_usage
  WHERE customer_id IS NOT NULL AND data_used_mb >= 0 AND session_duration_min >= 0
  QUALIFY row_number() OVER (PARTITION BY usage_id ORDER BY
    customer_id NULLS LAST, plan_id NULLS LAST, data_used_mb NULLS LAST,
    session_duration_min NULLS LAST, session_date NULLS LAST, network_type NULLS LAST) = 1
),
u_gb AS (
  SELECT usage_id, customer_id, plan_id, data_used_mb, session_duration_min, session_date,
    upper(trim(network_type, ' ')) AS network_type,
    CAST(coalesce(round(TRY_CAST(CAST(data_used_mb / 1024 AS VARCHAR) AS DECIMAL(38, 12)), 2),
                  round(data_used_mb / 1024, 2)) AS DOUBLE) AS data_used_gb,
    CASE WHEN regexp_full_match(session_date, '(?s)[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[ T].*)?')
         THEN CAST(try_strptime(substr(session_date, 1, 10), '%Y-%m-%d') AS DATE) END
      AS usage_date
  FROM u_kept
),
silver_usage AS (
  SELECT *,
    CASE WHEN data_used_gb < 1 THEN 'Low Usage' WHEN data_used_gb < 5 THEN 'Medium Usage'
         ELSE 'High Usage' END AS usage_category
  FROM u_gb
),
r_kept AS (
  SELECT * FROM recharge WHERE customer_id IS NOT NULL AND amount > 0
  QUALIFY row_number() OVER (PARTITION BY recharge_id ORDER BY
    customer_id NULLS LAST, plan_id NULLS LAST, amount NULLS LAST, cashback NULLS LAST,
    channel NULLS LAST, status NULLS LAST, recharge_date NULLS LAST) = 1
),
r_filled AS (
  SELECT recharge_id, customer_id, plan_id, amount,
    CASE WHEN cashback IS NULL OR isnan(cashback) THEN 0.0 ELSE cashback END AS cashback,
    upper(trim(coalesce(channel, 'Unknown'), ' ')) AS channel,
    upper(trim(coalesce(status, 'Pending'), ' ')) AS status,
    recharge_date
  FROM r_kept
),
silver_recharge AS (
  SELECT *,
    amount - cashback AS net_revenue,
    CASE WHEN regexp_full_match(recharge_date, '(?s)[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[ T].*)?')
         THEN CAST(try_strptime(substr(recharge_date, 1, 10), '%Y-%m-%d') AS DATE) END
      AS recharge_day,
    CASE WHEN amount < 200 THEN 'Small' WHEN amount < 700 THEN 'Medium' ELSE 'Large' END
      AS recharge_category
  FROM r_filled
),
q_kept AS (
  SELECT * FROM complaints WHERE customer_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY complaint_id ORDER BY
    customer_id NULLS LAST, complaint_type NULLS LAST, status NULLS LAST,
    priority NULLS LAST, resolution_days NULLS LAST, complaint_date NULLS LAST,
    remarks NULLS LAST) = 1
),
q_filled AS (
  SELECT complaint_id, customer_id,
    array_to_string(list_transform(string_split(lower(trim(complaint_type, ' ')), ' '),
      lambda w: concat(upper(w[1:1]), w[2:])), ' ') AS complaint_type,
    coalesce(upper(trim(status, ' ')), 'OPEN') AS status,
    coalesce(priority, 'MEDIUM') AS priority,
    coalesce(resolution_days, 0) AS resolution_days,
    complaint_date, remarks
  FROM q_kept
),
silver_complaints AS (
  SELECT *,
    CASE WHEN resolution_days <= 2 THEN 'Fast' WHEN resolution_days <= 7 THEN 'Medium'
         ELSE 'Delayed' END AS resolution_category,
    CASE WHEN regexp_full_match(complaint_date, '(?s)[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[ T].*)?')
         THEN CAST(try_strptime(substr(complaint_date, 1, 10), '%Y-%m-%d') AS DATE) END
      AS complaint_day,
    CASE WHEN priority = 'HIGH' THEN 3 WHEN priority = 'MEDIUM' THEN 2 ELSE 1 END
      AS priority_score
  FROM q_filled
),
gold_churn AS (
  SELECT c.customer_id, c.first_name, c.last_name, c.gender, c.age, p.plan_name, p.plan_type,
    p.monthly_price, c.is_active, c.churn_flag, c.customer_status, c.join_date,
    c.device_type, c.preferred_channel,
    CASE WHEN c.churn_flag = 1 THEN 'High Risk Customer' ELSE 'Active Customer' END
      AS churn_category
  FROM silver_customers c LEFT JOIN silver_plans p ON c.plan_id = p.plan_id
),
gold_revenue AS (
  SELECT r.customer_id, r.recharge_id, r.plan_id, p.plan_name, p.plan_type, p.monthly_price,
    r.amount, r.cashback, r.net_revenue, r.channel, r.status, r.recharge_day,
    c.first_name, c.last_name, c.email, c.gender, c.age, c.join_date, c.is_active,
    c.churn_flag, c.device_type, c.preferred_channel, c.customer_status,
    CASE WHEN r.net_revenue < 200 THEN 'Low Revenue'
         WHEN r.net_revenue < 700 THEN 'Medium Revenue' ELSE 'High Revenue' END
      AS revenue_category
  FROM silver_recharge r
  LEFT JOIN silver_plans p ON r.plan_id = p.plan_id
  LEFT JOIN silver_customers c ON r.customer_id = c.customer_id
  WHERE r.status = 'SUCCESS'
),
gold_usage AS (
  SELECT u.usage_id, u.customer_id, u.data_used_gb, u.session_duration_min, u.network_type,
    u.usage_date, u.usage_category, c.first_name, c.last_name, c.device_type,
    p.plan_name, p.plan_type,
    CASE WHEN u.data_used_gb < 1 THEN 'Low User' WHEN u.data_used_gb < 5 THEN 'Medium User'
         ELSE 'Heavy User' END AS customer_usage_segment
  FROM silver_usage u
  LEFT JOIN silver_customers c ON u.customer_id = c.customer_id
  LEFT JOIN silver_plans p ON u.plan_id = p.plan_id
),
gold_complaints AS (
  SELECT q.complaint_id, q.customer_id, q.complaint_type, q.status, q.priority,
    q.resolution_days, q.resolution_category, q.priority_score, q.complaint_day,
    c.first_name, c.last_name, c.device_type,
    CASE WHEN q.priority_score = 3 THEN 'Critical' WHEN q.priority_score = 2 THEN 'Moderate'
         ELSE 'Low' END AS complaint_severity,
    CASE WHEN q.resolution_days <= 2 THEN 'Excellent' WHEN q.resolution_days <= 7 THEN 'Average'
         ELSE 'Poor' END AS service_performance
  FROM silver_complaints q LEFT JOIN silver_customers c ON q.customer_id = c.customer_id
)
