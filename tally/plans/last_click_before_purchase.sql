-- Every purchase with the latest earlier click of the same user; of simultaneous ones the largest id.
WITH clicks AS (
    SELECT user_id, ts, max(event_id) AS click_id FROM events
    WHERE event_type = 'click' AND user_id IS NOT NULL AND ts IS NOT NULL
    GROUP BY user_id, ts
)
SELECT p.event_id, p.user_id, p.ts, p.value, c.click_id, c.ts AS click_ts
FROM (SELECT * FROM events WHERE event_type = 'purchase') p
ASOF LEFT JOIN clicks c ON p.user_id = c.user_id AND p.ts > c.ts
