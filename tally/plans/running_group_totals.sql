-- Totals per (grp, item) over deduplicated records, with the last arrival day.
-- Valid lines: not null, with a '/', and a non-empty host after the scheme.
WITH once AS (SELECT DISTINCT * FROM access_log),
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
)
SELECT grp, item, count(*) AS cnt, max(DATE '1970-01-01' + CAST(floor(epoch_us(arrived_at) / 86400000000) AS INTEGER)) AS last_day
FROM hits GROUP BY grp, item
