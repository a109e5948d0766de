-- Each (year, month) with the ascending list of all its temperatures and their count.
WITH f AS (
  SELECT string_split(line, chr(9)) AS f FROM reading_lines
), r AS (
  SELECT CAST(f[1] AS INTEGER) AS year, CAST(split_part(f[2], ',', 1) AS INTEGER) AS month,
         CAST(f[3] AS INTEGER) AS temp
  FROM f
)
SELECT year, month, list(temp ORDER BY temp) AS sorted_values, count(*) AS n_values
FROM r GROUP BY year, month
