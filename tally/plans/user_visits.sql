-- Each user's events in visits that end before more than 30 minutes without events.
WITH known AS (SELECT * FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
marked AS (
    SELECT *, coalesce(ts > lag(ts) OVER (PARTITION BY user_id ORDER BY ts) + INTERVAL 30 MINUTE, true) AS starts
    FROM known
),
numbered AS (
    SELECT *, count(*) FILTER (WHERE starts) OVER (PARTITION BY user_id ORDER BY ts) AS visit FROM marked
)
SELECT user_id, min(ts) AS visit_start, max(ts) AS visit_end, count(*) AS events,
    count(*) FILTER (WHERE event_type = 'purchase') AS purchases
FROM numbered
GROUP BY user_id, visit
