-- Every reading with the dense rank of its month and its temperature rank in the month.
WITH f AS (
  SELECT line_id, string_split(line, chr(9)) AS f FROM reading_lines
), r AS (
  SELECT line_id, CAST(f[1] AS INTEGER) AS year, CAST(split_part(f[2], ',', 1) AS INTEGER) AS month,
         CAST(f[3] AS INTEGER) AS temp
  FROM f
)
SELECT line_id, year, month, temp,
       dense_rank() OVER (ORDER BY year, month) AS month_rank,
       rank() OVER (PARTITION BY year, month ORDER BY temp) AS temp_rank
FROM r
