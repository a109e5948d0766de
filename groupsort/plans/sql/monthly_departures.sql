-- Each month's range and median, and its departure from the month's median over all years.
WITH f AS (
  SELECT string_split(line, chr(9)) AS f FROM reading_lines
), r AS (
  SELECT CAST(f[1] AS INTEGER) AS year, CAST(split_part(f[2], ',', 1) AS INTEGER) AS month,
         CAST(f[3] AS INTEGER) AS temp FROM f
), m AS (
  SELECT year, month, count(*) AS n_readings, min(temp) AS coldest, median(temp) AS median,
         max(temp) AS warmest FROM r GROUP BY year, month
), n AS (
  SELECT month, median(temp) AS normal FROM r GROUP BY month
)
SELECT year, month, n_readings, coldest, median, warmest, normal, median - normal AS departure
FROM m JOIN n USING (month)
