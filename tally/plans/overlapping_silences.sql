-- Times of more than an hour without hits, as far as two subjects share them.
WITH once AS (SELECT DISTINCT * FROM access_log WHERE hit_ts IS NOT NULL AND contains(line, '/')),
hits AS (
    SELECT hit_ts, arrived_at, split_part(host, '.', 1) AS grp, lower(split_part(host, '.', 1)) AS subject,
        regexp_extract(line, '[^/]*$') AS item
    FROM (
        SELECT *, regexp_extract(regexp_extract(line, '^((?s).*)/', 1),
            '^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)', 1) AS host
        FROM once
    )
    WHERE host <> ''
),
steps AS (
    SELECT subject, hit_ts AS until_ts, lag(hit_ts) OVER (PARTITION BY subject ORDER BY hit_ts) AS from_ts FROM hits
),
silences AS (SELECT * FROM steps WHERE until_ts > from_ts + INTERVAL 1 HOUR)
SELECT a.subject AS subject_a, b.subject AS subject_b, greatest(a.from_ts, b.from_ts) AS silent_from,
    least(a.until_ts, b.until_ts) AS silent_until
FROM silences a JOIN silences b
ON a.subject < b.subject AND greatest(a.from_ts, b.from_ts) < least(a.until_ts, b.until_ts)
