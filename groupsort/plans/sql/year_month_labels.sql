-- Unpadded year-month label of every reading.
WITH f AS (
  SELECT line_id, string_split(line, chr(9)) AS f FROM reading_lines
)
SELECT line_id,
       CAST(CAST(f[1] AS INTEGER) AS VARCHAR) || '-' ||
       CAST(CAST(split_part(f[2], ',', 1) AS INTEGER) AS VARCHAR) AS year_month
FROM f
