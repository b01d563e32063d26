-- Hits per UTC day and group that had arrived by the end of the day, all hits, and the last day that added any.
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
days AS (
    SELECT CAST(hit_ts AS DATE) AS hit_day, CAST(arrived_at AS DATE) AS arrival_day, grp FROM hits
)
SELECT hit_day, grp, count(*) FILTER (WHERE arrival_day <= hit_day) AS published, count(*) AS corrected,
    max(arrival_day) FILTER (WHERE arrival_day > hit_day) AS last_change
FROM days
GROUP BY hit_day, grp
