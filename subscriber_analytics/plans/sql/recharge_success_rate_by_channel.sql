-- recharge_success_rate_by_channel: appended to layers.sql
SELECT channel, CAST(count(*) AS BIGINT) AS attempts,
  CAST(count(*) FILTER (WHERE status = 'SUCCESS') AS BIGINT) AS successful,
  CAST(count(*) FILTER (WHERE status = 'SUCCESS') AS DOUBLE) / count(*) AS success_rate
FROM silver_recharge GROUP BY channel
