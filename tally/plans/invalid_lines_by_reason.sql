-- Invalid rows per reason, with the smallest offending line.
WITH parsed AS (
    SELECT *,
        regexp_extract(line, '[^/]*$') AS item,
        CASE WHEN contains(line, '/')
             THEN left(line, length(line) - length(regexp_extract(line, '[^/]*$')) - 1) END AS prefix
    FROM access_log
),
fields AS (
    SELECT *,
        regexp_extract(prefix, '^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)', 1) AS host
    FROM parsed
),
reasons AS (
    SELECT line,
        CASE WHEN line IS NULL THEN 'null'
             WHEN NOT contains(line, '/') THEN 'no_slash'
             WHEN coalesce(host, '') = '' THEN 'no_host' END AS reason
    FROM fields
)
SELECT reason, count(*) AS n_rows, min(line) AS example
FROM reasons WHERE reason IS NOT NULL GROUP BY reason
