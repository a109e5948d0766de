-- Integer-pair ingest: one typed record per non-blank line.
WITH t AS (
  SELECT line_id, regexp_extract_all(line, '[^ \t\n\r\f]+') AS tk FROM pair_lines
)
SELECT line_id, CAST(tk[1] AS INTEGER) AS key, CAST(coalesce(tk[2], '0') AS INTEGER) AS value
FROM t WHERE len(tk) > 0
