-- Each integer key with the ascending list of all its values and their count.
WITH t AS (
  SELECT regexp_extract_all(line, '[^ \t\n\r\f]+') AS tk FROM pair_lines
), p AS (
  SELECT CAST(tk[1] AS INTEGER) AS key, CAST(coalesce(tk[2], '0') AS INTEGER) AS value
  FROM t WHERE len(tk) > 0
)
SELECT key, list(value ORDER BY value) AS sorted_values, count(*) AS n_values
FROM p GROUP BY key
