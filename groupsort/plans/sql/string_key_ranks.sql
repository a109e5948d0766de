-- Distinct text keys, their line count and rank in UTF-16 code-unit order.
-- Code points U+E000..U+FFFF are lifted above U+10FFFF, which is where UTF-16
-- puts them relative to the surrogate pairs of the supplementary planes.
WITH t AS (
  SELECT regexp_extract_all(line, '[^ \t\n\r\f]+') AS tk FROM token_lines
), k AS (
  SELECT tk[1] AS key, count(*) AS n_lines FROM t WHERE len(tk) > 0 GROUP BY tk[1]
)
SELECT key, n_lines,
       row_number() OVER (ORDER BY list_transform(string_split(key, ''),
         lambda c: CASE WHEN unicode(c) BETWEEN 57344 AND 65535 THEN unicode(c) + 2097152
                        ELSE unicode(c) END)) AS key_rank
FROM k
