-- Each user's events in time order, cut where more than 24 hours pass between two of them.
WITH e AS (
  SELECT DISTINCT * FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL
), b AS (
  SELECT *, ts > lag(ts) OVER w + INTERVAL 24 HOUR AS after_pause FROM e
  WINDOW w AS (PARTITION BY user_id ORDER BY ts, event_id, event_type NULLS FIRST)
), v AS (
  SELECT *, 1 + count(*) FILTER (after_pause) OVER w AS visit FROM b
  WINDOW w AS (PARTITION BY user_id ORDER BY ts, event_id, event_type NULLS FIRST)
)
SELECT user_id, visit, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS n_events,
       list(event_type ORDER BY ts, event_id, event_type NULLS FIRST) AS path
FROM v GROUP BY user_id, visit
