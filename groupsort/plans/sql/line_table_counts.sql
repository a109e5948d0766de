-- Per line table: all lines, blank lines, key-only lines and lines its job rejects.
WITH pt AS (
  SELECT regexp_extract_all(line, '[^ \t\n\r\f]+') AS tk FROM pair_lines
), tt AS (
  SELECT regexp_extract_all(line, '[^ \t\n\r\f]+') AS tk FROM token_lines
), rt AS (
  SELECT regexp_extract_all(line, '[^ \t\n\r\f]+') AS tk, string_split(line, chr(9)) AS f
  FROM reading_lines
)
SELECT 'pair_lines' AS table_name, count(*) AS lines,
       count(*) FILTER (WHERE len(tk) = 0) AS blank,
       count(*) FILTER (WHERE len(tk) = 1) AS key_only,
       count(*) FILTER (WHERE len(tk) > 0 AND (
         NOT regexp_full_match(tk[1], '[+-]?[0-9]+') OR TRY_CAST(tk[1] AS INTEGER) IS NULL
         OR (tk[2] IS NOT NULL AND (NOT regexp_full_match(tk[2], '[+-]?[0-9]+')
                                    OR TRY_CAST(tk[2] AS INTEGER) IS NULL)))) AS bad
FROM pt
UNION ALL
SELECT 'token_lines', count(*),
       count(*) FILTER (WHERE len(tk) = 0),
       count(*) FILTER (WHERE len(tk) = 1),
       count(*) FILTER (WHERE tk[2] IS NOT NULL AND (NOT regexp_full_match(tk[2], '[+-]?[0-9]+')
                                                     OR TRY_CAST(tk[2] AS INTEGER) IS NULL))
FROM tt
UNION ALL
SELECT 'reading_lines', count(*),
       count(*) FILTER (WHERE len(tk) = 0),
       count(*) FILTER (WHERE len(tk) = 1),
       count(*) FILTER (WHERE
         f[1] IS NULL OR NOT regexp_full_match(f[1], '[+-]?[0-9]+') OR TRY_CAST(f[1] AS INTEGER) IS NULL
         OR f[2] IS NULL OR NOT regexp_full_match(split_part(f[2], ',', 1), '[+-]?[0-9]+')
         OR TRY_CAST(split_part(f[2], ',', 1) AS INTEGER) IS NULL
         OR f[3] IS NULL OR NOT regexp_full_match(f[3], '[+-]?[0-9]+') OR TRY_CAST(f[3] AS INTEGER) IS NULL)
FROM rt
