-- Temperature job: every temperature of each (year, month), coldest first.
WITH f AS (
  SELECT string_split(line, chr(9)) AS f FROM reading_lines
), r AS (
  SELECT CAST(f[1] AS INTEGER) AS year, CAST(split_part(f[2], ',', 1) AS INTEGER) AS month,
         CAST(f[3] AS INTEGER) AS temp
  FROM f
)
SELECT CAST(year AS VARCHAR) || '-' || CAST(month AS VARCHAR) AS year_month,
       string_agg(CAST(temp AS VARCHAR), ',' ORDER BY temp) AS sorted_values
FROM r GROUP BY year, month
