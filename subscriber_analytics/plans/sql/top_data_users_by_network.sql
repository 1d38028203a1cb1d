-- top_data_users_by_network: appended to layers.sql
SELECT network_type, customer_id, total_data_gb,
  CAST(rank_in_network AS INTEGER) AS rank_in_network FROM (
  SELECT network_type, customer_id, (CASE WHEN bool_or(isnan(data_used_gb)) THEN CAST('nan' AS DOUBLE) ELSE sum(CAST(round(CASE WHEN isnan(data_used_gb) THEN 0 ELSE data_used_gb END * 100) AS BIGINT)) / 100.0 END) AS total_data_gb,
    row_number() OVER (PARTITION BY network_type ORDER BY (CASE WHEN bool_or(isnan(data_used_gb)) THEN CAST('nan' AS DOUBLE) ELSE sum(CAST(round(CASE WHEN isnan(data_used_gb) THEN 0 ELSE data_used_gb END * 100) AS BIGINT)) / 100.0 END) DESC NULLS LAST,
      customer_id NULLS LAST) AS rank_in_network
  FROM silver_usage GROUP BY network_type, customer_id)
WHERE rank_in_network <= 3
