-- Hits per subject and UTC hour, silent hours included, with the median of the same hour of the day.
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
counts AS (
    SELECT subject, epoch_us(hit_ts) // 3600000000 AS h, count(*) AS hits FROM hits GROUP BY ALL
),
grid AS (
    SELECT subject, unnest(range((SELECT min(h) FROM counts), (SELECT max(h) FROM counts) + 1)) AS h
    FROM (SELECT DISTINCT subject FROM counts)
),
filled AS (SELECT subject, h, coalesce(hits, 0) AS hits FROM grid LEFT JOIN counts USING (subject, h))
SELECT subject, to_timestamp(h * 3600) AS hour, hits,
    CAST(median(hits) OVER (PARTITION BY subject, h % 24) AS DOUBLE) AS usual
FROM filled
