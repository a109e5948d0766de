-- The 100 groups of each job with the longest value lists, ties included.
WITH lists AS (
  SELECT 'pair_lines' AS table_name, CAST(CAST(tk[1] AS INTEGER) AS VARCHAR) AS key,
         CAST(coalesce(tk[2], '0') AS INTEGER) AS value
  FROM (SELECT regexp_extract_all(line, '[^ \t\n\r\f]+') AS tk FROM pair_lines) WHERE len(tk) > 0
  UNION ALL
  SELECT 'token_lines', tk[1], CAST(coalesce(tk[2], '0') AS INTEGER)
  FROM (SELECT regexp_extract_all(line, '[^ \t\n\r\f]+') AS tk FROM token_lines) WHERE len(tk) > 0
  UNION ALL
  SELECT 'reading_lines', CAST(f[1] AS INTEGER) || '-' || CAST(split_part(f[2], ',', 1) AS INTEGER),
         CAST(f[3] AS INTEGER)
  FROM (SELECT string_split(line, chr(9)) AS f FROM reading_lines)
), sizes AS (
  SELECT table_name, key, count(*) AS n_values,
         strlen(string_agg(CAST(value AS VARCHAR), ',')) AS list_bytes
  FROM lists GROUP BY table_name, key
)
SELECT *, rank() OVER (PARTITION BY table_name ORDER BY list_bytes DESC) AS size_rank
FROM sizes QUALIFY size_rank <= 100
