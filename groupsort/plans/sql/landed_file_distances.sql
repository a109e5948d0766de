-- Each landed file's greatest difference from its table's other files in the share of values up to any number.
WITH lines AS (
  SELECT 'pair_lines' AS table_name, path, line FROM pair_lines
  UNION ALL SELECT 'token_lines', path, line FROM token_lines
  UNION ALL SELECT 'reading_lines', path, line FROM reading_lines
), parts AS (
  SELECT *, regexp_extract_all(line, '[^ \t\n\r\f]+') AS tk, string_split(line, chr(9)) AS f FROM lines
), picked AS (
  SELECT table_name, path,
         CASE table_name WHEN 'pair_lines' THEN [tk[1], coalesce(tk[2], '0')]
                         WHEN 'token_lines' THEN [CASE WHEN len(tk) > 0 THEN '0' END, coalesce(tk[2], '0')]
                         ELSE [f[1], split_part(f[2], ',', 1), f[3]] END AS parts
  FROM parts
), v AS (
  SELECT table_name, path, TRY_CAST(parts[-1] AS INTEGER) AS value FROM picked
  WHERE len(list_filter(parts, lambda x: x IS NULL OR NOT regexp_full_match(x, '[+-]?[0-9]+')
                                         OR TRY_CAST(x AS INTEGER) IS NULL)) = 0
), files AS (
  SELECT DISTINCT table_name, path FROM lines
), grid AS (
  SELECT table_name, path, value, coalesce(n, 0) AS n
  FROM files JOIN (SELECT DISTINCT table_name, value FROM v) USING (table_name)
  LEFT JOIN (SELECT table_name, path, value, count(*) AS n FROM v GROUP BY ALL) USING (table_name, path, value)
), upto AS (
  SELECT table_name, path, value, sum(n) OVER (PARTITION BY table_name, path ORDER BY value) AS own,
         sum(n) OVER (PARTITION BY table_name ORDER BY value) AS whole,
         sum(n) OVER (PARTITION BY table_name, path) AS own_all, sum(n) OVER (PARTITION BY table_name) AS whole_all
  FROM grid
)
SELECT table_name, path, CAST(coalesce(max(own_all), 0) AS BIGINT) AS n_values,
       max(abs(own / nullif(own_all, 0) - (whole - own) / nullif(whole_all - own_all, 0))) AS distance
FROM files LEFT JOIN upto USING (table_name, path) GROUP BY table_name, path
