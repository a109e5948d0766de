-- The first successful run that started at or after each line landed, and the failed runs before it.
WITH l AS (
  SELECT line_id, min(received_at) AS landed,
         CASE min(job) WHEN 'int' THEN 'int_key' WHEN 'string' THEN 'string_key'
                       WHEN 'temp' THEN 'monthly_temperatures' END AS job
  FROM inbox_lines GROUP BY line_id
), r AS (
  SELECT DISTINCT run_id, job, started_at AT TIME ZONE 'UTC' AS started, status IS NOT DISTINCT FROM 'ok' AS ok FROM job_runs
), t AS (
  SELECT line_id, run_id, started FROM l JOIN r ON l.job = r.job AND ok AND started >= landed
  QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY started, run_id) = 1
)
SELECT l.line_id, t.run_id, (epoch_us(t.started) - epoch_us(l.landed)) // 1000000 AS waited_seconds,
       count(r.run_id) AS n_not_ok
FROM l LEFT JOIN t ON t.line_id = l.line_id
LEFT JOIN r ON r.job = l.job AND NOT r.ok AND r.started >= l.landed AND (t.started IS NULL OR r.started < t.started)
GROUP BY l.line_id, t.run_id, t.started, l.landed
