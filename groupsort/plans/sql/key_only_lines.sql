-- Lines of token_lines holding exactly one token, with value 0.
WITH t AS (
  SELECT line_id, regexp_extract_all(line, '[^ \t\n\r\f]+') AS tk FROM token_lines
)
SELECT line_id, tk[1] AS key, 0 AS value FROM t WHERE len(tk) = 1
