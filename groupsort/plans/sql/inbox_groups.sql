-- All three jobs over the distinct valid landed lines: one row per job and group.
WITH d AS (
  SELECT line_id, arg_min(job, received_at) AS job, arg_min(line, received_at) AS line
  FROM inbox_lines GROUP BY line_id
), p AS (
  SELECT line_id, job, regexp_extract_all(line, '[^ \t\n\r\f]+') AS tk,
         string_split(line, chr(9)) AS f
  FROM d
), s AS (
  SELECT job, len(tk) AS ntok, tk[1] AS t1,
         CASE WHEN regexp_full_match(tk[1], '[+-]?[0-9]+') THEN TRY_CAST(tk[1] AS INTEGER) END AS i1,
         tk[2] AS t2,
         CASE WHEN regexp_full_match(tk[2], '[+-]?[0-9]+') THEN TRY_CAST(tk[2] AS INTEGER) END AS i2,
         CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS INTEGER) END AS y,
         CASE WHEN regexp_full_match(split_part(f[2], ',', 1), '[+-]?[0-9]+')
              THEN TRY_CAST(split_part(f[2], ',', 1) AS INTEGER) END AS m,
         f[2] IS NOT NULL AS has_m,
         CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+') THEN TRY_CAST(f[3] AS INTEGER) END AS t
  FROM p
), rec AS (
  SELECT 'int' AS job, CAST(i1 AS VARCHAR) AS key, coalesce(i2, 0) AS value FROM s
  WHERE job = 'int' AND ntok > 0 AND i1 IS NOT NULL AND (t2 IS NULL OR i2 IS NOT NULL)
  UNION ALL
  SELECT 'string', t1, coalesce(i2, 0) FROM s
  WHERE job = 'string' AND ntok > 0 AND (t2 IS NULL OR i2 IS NOT NULL)
  UNION ALL
  SELECT 'temp', CAST(y AS VARCHAR) || '-' || CAST(m AS VARCHAR), t FROM s
  WHERE job = 'temp' AND y IS NOT NULL AND has_m AND m IS NOT NULL AND t IS NOT NULL
)
SELECT job, key, string_agg(CAST(value AS VARCHAR), ',' ORDER BY value) AS sorted_values
FROM rec GROUP BY job, key
