-- Every value of every integer key with its place in ascending order.
WITH t AS (
  SELECT regexp_extract_all(line, '[^ \t\n\r\f]+') AS tk FROM pair_lines
), p AS (
  SELECT CAST(tk[1] AS INTEGER) AS key, CAST(coalesce(tk[2], '0') AS INTEGER) AS value
  FROM t WHERE len(tk) > 0
)
SELECT key, row_number() OVER (PARTITION BY key ORDER BY value) AS pos, value FROM p
