-- Each valid landed reading's place among all archived temperatures of its month number.
WITH a AS (
  SELECT CAST(split_part(f[2], ',', 1) AS INTEGER) AS month, CAST(f[3] AS INTEGER) AS temp
  FROM (SELECT string_split(line, chr(9)) AS f FROM reading_lines)
), parts AS (
  SELECT DISTINCT line_id, f[1] AS y, split_part(f[2], ',', 1) AS m, f[3] AS t
  FROM (SELECT line_id, string_split(line, chr(9)) AS f FROM inbox_lines WHERE job = 'temp')
), landed AS (
  SELECT line_id, TRY_CAST(y AS INTEGER) AS year, TRY_CAST(m AS INTEGER) AS month, TRY_CAST(t AS INTEGER) AS temp
  FROM parts
  WHERE regexp_full_match(y, '[+-]?[0-9]+') AND regexp_full_match(m, '[+-]?[0-9]+')
    AND regexp_full_match(t, '[+-]?[0-9]+')
), placed AS (
  SELECT l.line_id, l.year, l.month, l.temp, count(a.temp) AS n_archive,
         count(*) FILTER (a.temp < l.temp) AS n_colder, count(*) FILTER (a.temp = l.temp) AS n_equal
  FROM landed l LEFT JOIN a ON a.month = l.month
  WHERE l.year IS NOT NULL AND l.month IS NOT NULL AND l.temp IS NOT NULL
  GROUP BY l.line_id, l.year, l.month, l.temp
)
SELECT *, CASE WHEN n_archive > 0 AND n_colder + n_equal = 0 THEN 'low'
               WHEN n_archive > 0 AND n_colder = n_archive THEN 'high' END AS record
FROM placed
