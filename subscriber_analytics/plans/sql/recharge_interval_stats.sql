-- recharge_interval_stats: appended to layers.sql
SELECT customer_id, CAST(count(*) AS BIGINT) AS recharges,
  min(recharge_day) AS first_day, max(recharge_day) AS last_day,
  CAST(max(recharge_day) - min(recharge_day) AS DOUBLE) / (count(*) - 1) AS avg_gap_days
FROM gold_revenue WHERE recharge_day IS NOT NULL GROUP BY customer_id HAVING count(*) >= 2
