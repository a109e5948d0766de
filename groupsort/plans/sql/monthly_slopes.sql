-- Each month number's median slope between the mean temperatures of any two years, per decade.
WITH f AS (
  SELECT string_split(line, chr(9)) AS f FROM reading_lines
), l AS (
  SELECT CAST(f[1] AS INTEGER) AS year, CAST(split_part(f[2], ',', 1) AS INTEGER) AS month,
         avg(CAST(f[3] AS INTEGER)) AS level FROM f GROUP BY ALL
), s AS (
  SELECT a.month, (b.level - a.level) / (CAST(b.year AS BIGINT) - a.year) AS slope
  FROM l a JOIN l b ON a.month = b.month AND a.year < b.year
), t AS (
  SELECT month, 10 * median(slope) AS per_decade, count(*) FILTER (slope > 0) AS n_rising,
         count(*) FILTER (slope < 0) AS n_falling FROM s GROUP BY month
)
SELECT month, n_years, per_decade, coalesce(n_rising, 0) AS n_rising, coalesce(n_falling, 0) AS n_falling
FROM (SELECT month, count(*) AS n_years FROM l GROUP BY month) LEFT JOIN t USING (month)
