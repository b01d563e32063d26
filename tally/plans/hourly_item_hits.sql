-- Per (grp, item, UTC hour of hit_ts), each record once: hits that arrived before the
-- hour's end plus two hours, and late ones that arrived after that. Null hit_ts left out.
-- Valid lines: not null, with a '/', and a non-empty host after the scheme.
WITH once AS (SELECT DISTINCT * FROM access_log WHERE hit_ts IS NOT NULL),
parsed AS (
    SELECT *,
        regexp_extract(line, '[^/]*$') AS item,
        CASE WHEN contains(line, '/')
             THEN left(line, length(line) - length(regexp_extract(line, '[^/]*$')) - 1) END AS prefix
    FROM once
),
fields AS (
    SELECT *,
        regexp_extract(prefix, '^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)', 1) AS host
    FROM parsed
),
hits AS (
    SELECT *, split_part(host, '.', 1) AS grp
    FROM fields
    WHERE line IS NOT NULL AND contains(line, '/') AND host <> ''
),
windowed AS (
    SELECT grp, item, arrived_at,
        to_timestamp(floor(epoch_us(hit_ts) / 3600000000) * 3600) AS window_start
    FROM hits
)
SELECT grp, item, window_start,
    count(*) FILTER (WHERE arrived_at < window_start + INTERVAL 3 HOUR) AS hits,
    count(*) FILTER (WHERE arrived_at >= window_start + INTERVAL 3 HOUR) AS late
FROM windowed
GROUP BY grp, item, window_start
