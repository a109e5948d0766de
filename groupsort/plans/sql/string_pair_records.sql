-- String-pair ingest: verbatim first token and integer value per non-blank line.
WITH t AS (
  SELECT line_id, regexp_extract_all(line, '[^ \t\n\r\f]+') AS tk FROM token_lines
)
SELECT line_id, tk[1] AS key, CAST(coalesce(tk[2], '0') AS INTEGER) AS value
FROM t WHERE len(tk) > 0
