-- Top 3 items per (UTC hit day, group), each record once.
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
counts AS (
    SELECT DATE '1970-01-01' + CAST(floor(epoch_us(hit_ts) / 86400000000) AS INTEGER) AS day, grp, item, count(*) AS cnt
    FROM hits GROUP BY 1, 2, 3
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY day, grp ORDER BY cnt DESC, item) AS rnk FROM counts
)
SELECT day, grp, item, cnt, rnk FROM ranked WHERE rnk <= 3
