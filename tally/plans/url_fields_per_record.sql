-- Every record split into prefix, host, group and item, with a validity flag.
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
flagged AS (
    SELECT *, coalesce(line IS NOT NULL AND contains(line, '/') AND host <> '', false) AS valid
    FROM fields
)
SELECT rec_id, line, prefix,
       CASE WHEN valid THEN host END AS host,
       CASE WHEN valid THEN split_part(host, '.', 1) END AS grp,
       CASE WHEN contains(line, '/') THEN item END AS item,
       valid
FROM flagged
