-- standalone
WITH cols AS (
  SELECT CASE table_name
    WHEN 'customers' THEN 'bronze_customers'
    WHEN 'plans' THEN 'bronze_plans'
    WHEN 'internet_usage' THEN 'bronze_usage'
    WHEN 'recharge' THEN 'bronze_recharge'
    WHEN 'complaints' THEN 'bronze_complaints'
    END AS table_name, CAST(ordinal_position AS INTEGER) AS position, column_name,
    CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'DOUBLE' THEN 'double'
      WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'DATE' THEN 'date'
      ELSE lower(data_type) END AS data_type
  FROM information_schema.columns WHERE table_name IN ('customers', 'plans', 'internet_usage', 'recharge', 'complaints')),
widths AS (SELECT table_name, max(position) AS n FROM cols GROUP BY table_name)
SELECT table_name, position, column_name, data_type FROM cols
UNION ALL SELECT table_name, CAST(n + 1 AS INTEGER), 'load_date', 'timestamp' FROM widths
UNION ALL SELECT table_name, CAST(n + 2 AS INTEGER), 'source', 'string' FROM widths
