-- Temperature ingest: year, month (before the first comma) and temperature per line.
WITH f AS (
  SELECT line_id, string_split(line, chr(9)) AS f FROM reading_lines
)
SELECT line_id, CAST(f[1] AS INTEGER) AS year, CAST(split_part(f[2], ',', 1) AS INTEGER) AS month,
       CAST(f[3] AS INTEGER) AS temp
FROM f
