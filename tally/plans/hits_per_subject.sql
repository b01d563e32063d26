-- Hits and distinct items of every catalog subject, 0 when unvisited.
-- Valid lines: not null, with a '/', and a non-empty host after the scheme.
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
hits AS (
    SELECT *, split_part(host, '.', 1) AS grp
    FROM fields
    WHERE line IS NOT NULL AND contains(line, '/') AND host <> ''
),
per AS (SELECT grp, count(*) AS hits, count(DISTINCT item) AS items FROM hits GROUP BY grp)
SELECT s.subject_id, s.subject, s.title,
       CAST(coalesce(p.hits, 0) AS BIGINT) AS hits, CAST(coalesce(p.items, 0) AS BIGINT) AS items
FROM subjects s LEFT JOIN per p ON p.grp = s.subject
