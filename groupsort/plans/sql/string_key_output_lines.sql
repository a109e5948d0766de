-- The string job's output as text lines: key, a tab, then the sorted values.
WITH t AS (
  SELECT regexp_extract_all(line, '[^ \t\n\r\f]+') AS tk FROM token_lines
), p AS (
  SELECT tk[1] AS key, CAST(coalesce(tk[2], '0') AS INTEGER) AS value
  FROM t WHERE len(tk) > 0
)
SELECT key || chr(9) || string_agg(CAST(value AS VARCHAR), ',' ORDER BY value) AS line
FROM p GROUP BY key
