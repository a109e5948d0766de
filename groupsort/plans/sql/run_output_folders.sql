-- Each distinct run's output folder and whether another run claims the same one.
WITH r AS (
  SELECT run_id, min(started_at) AS started_at FROM job_runs GROUP BY run_id
), n AS (
  SELECT run_id, 'mr-' || strftime(started_at, '%Y%m%d%H%M%S') AS output_dir FROM r
)
SELECT run_id, output_dir, count(*) OVER (PARTITION BY output_dir) > 1 AS shared FROM n
