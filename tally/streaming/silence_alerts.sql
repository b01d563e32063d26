-- Every time t after which a subject had no hit for an hour, once any subject has a hit after t + 70 minutes,
-- with the subject's hits since its silence before. Counted are hits that arrived within ten minutes.
WITH once AS (
    SELECT DISTINCT * FROM access_log
    WHERE arrived_at BETWEEN hit_ts AND hit_ts + INTERVAL 10 MINUTE AND contains(line, '/')
),
hits AS (
    SELECT hit_ts, lower(split_part(host, '.', 1)) AS subject
    FROM (
        SELECT *, regexp_extract(regexp_extract(line, '^((?s).*)/', 1),
            '^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)', 1) AS host
        FROM once
    )
    WHERE host <> ''
),
steps AS (
    SELECT *, lead(hit_ts) OVER (PARTITION BY subject ORDER BY hit_ts) AS next_ts,
        count(*) OVER (PARTITION BY subject ORDER BY hit_ts) AS so_far
    FROM hits
),
silent AS (
    SELECT subject, hit_ts AS silent_since,
        so_far - coalesce(lag(so_far) OVER (PARTITION BY subject ORDER BY hit_ts), 0) AS hits
    FROM steps
    WHERE coalesce(next_ts > hit_ts + INTERVAL 1 HOUR, true)
)
SELECT * FROM silent
WHERE silent_since + INTERVAL 70 MINUTE < (SELECT max(hit_ts) FROM hits)
