-- Per group (its dense id by name): its number of counts and hits.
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
counts AS (SELECT grp, item, count(*) AS cnt FROM hits GROUP BY grp, item),
g AS (SELECT grp, count(*) AS n_rows, CAST(sum(cnt) AS BIGINT) AS hits FROM counts GROUP BY grp)
SELECT row_number() OVER (ORDER BY grp) - 1 AS gid, grp, n_rows, hits FROM g
