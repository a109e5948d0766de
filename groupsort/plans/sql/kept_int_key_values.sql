-- The kept table after merging every day: each integer key's values and latest day.
WITH d AS (
  SELECT line_id, arg_min(line, received_at) AS line,
         CAST(timezone('UTC', min(received_at)) AS DATE) AS day
  FROM inbox_lines WHERE job = 'int' GROUP BY line_id
), p AS (
  SELECT day, regexp_extract_all(line, '[^ \t\n\r\f]+') AS tk FROM d
), s AS (
  SELECT day, len(tk) AS ntok,
         CASE WHEN regexp_full_match(tk[1], '[+-]?[0-9]+') THEN TRY_CAST(tk[1] AS INTEGER) END AS i1,
         tk[2] AS t2,
         CASE WHEN regexp_full_match(tk[2], '[+-]?[0-9]+') THEN TRY_CAST(tk[2] AS INTEGER) END AS i2
  FROM p
)
SELECT i1 AS key, string_agg(CAST(coalesce(i2, 0) AS VARCHAR), ',' ORDER BY coalesce(i2, 0)) AS sorted_values,
       max(day) AS last_day
FROM s WHERE ntok > 0 AND i1 IS NOT NULL AND (t2 IS NULL OR i2 IS NOT NULL)
GROUP BY i1
