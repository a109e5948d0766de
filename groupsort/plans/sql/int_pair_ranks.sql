-- Distinct integer pairs, their line count and dense rank by key, then value.
WITH t AS (
  SELECT regexp_extract_all(line, '[^ \t\n\r\f]+') AS tk FROM pair_lines
), p AS (
  SELECT CAST(tk[1] AS INTEGER) AS key, CAST(coalesce(tk[2], '0') AS INTEGER) AS value
  FROM t WHERE len(tk) > 0
)
SELECT key, value, count(*) AS n, row_number() OVER (ORDER BY key, value) AS pair_rank
FROM p GROUP BY key, value
