-- complaint_keyword_counts: appended to layers.sql
SELECT complaint_type, word, CAST(count(*) AS BIGINT) AS complaints,
  CAST(sum(n) AS BIGINT) AS mentions
FROM (SELECT complaint_id, complaint_type, word, count(*) AS n FROM (
  SELECT complaint_id, complaint_type, unnest(regexp_split_to_array(lower(remarks), '\s+')) AS word
  FROM silver_complaints WHERE remarks IS NOT NULL) WHERE word <> ''
  GROUP BY 1, 2, 3)
GROUP BY 1, 2
