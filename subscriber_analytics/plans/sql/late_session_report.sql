-- late_session_report: appended to layers.sql
, timed AS (
  SELECT usage_id, CASE
    WHEN regexp_full_match(session_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
      THEN try_strptime(session_date, '%Y-%m-%d %H:%M:%S')
    WHEN regexp_full_match(session_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
      THEN try_strptime(session_date, '%Y-%m-%d') END AS session_time
  FROM silver_usage WHERE usage_id IS NOT NULL),
marked AS (
  SELECT usage_id, session_time, max(session_time) OVER (ORDER BY usage_id
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_mark
  FROM timed WHERE session_time IS NOT NULL)
SELECT usage_id, session_time, high_mark,
  (epoch_us(high_mark) - epoch_us(session_time)) / 3600000000.0 AS lag_hours
FROM marked WHERE (epoch_us(high_mark) - epoch_us(session_time)) / 3600000000.0 > 24
