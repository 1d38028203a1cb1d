-- failed_payment_recovery: appended to layers.sql
, failures AS (
  SELECT f.channel, f.amount, (SELECT min(s.recharge_day) FROM silver_recharge s
    WHERE s.customer_id = f.customer_id AND s.status = 'SUCCESS'
      AND s.recharge_day BETWEEN f.recharge_day AND f.recharge_day + 7) - f.recharge_day AS waited
  FROM silver_recharge f WHERE f.status = 'FAILED' AND f.recharge_day IS NOT NULL)
SELECT channel, CAST(count(*) AS BIGINT) AS failed, CAST(count(waited) AS BIGINT) AS recovered,
  CAST(count(waited) AS DOUBLE) / count(*) AS recovery_rate,
  CAST(sum(waited) AS DOUBLE) / nullif(count(waited), 0) AS avg_days_to_recovery,
  coalesce(CAST(sum(CAST(CAST(amount AS VARCHAR) AS DECIMAL(38,18)))
    FILTER (WHERE waited IS NULL AND NOT isnan(amount)) AS DOUBLE), 0.0) AS lost_amount
FROM failures GROUP BY channel
