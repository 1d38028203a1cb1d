-- usage_incremental_merge: appended to layers.sql
SELECT usage_id, customer_id, plan_id, data_used_mb, session_duration_min, session_date,
  network_type, data_used_gb, usage_date, usage_category FROM silver_usage
