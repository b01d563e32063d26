-- Each group's hits, share of all valid hits, distinct items and rank.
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
per AS (SELECT grp, count(*) AS hits, count(DISTINCT item) AS n_items FROM hits GROUP BY grp)
SELECT grp, hits, CAST(hits AS DOUBLE) / CAST(sum(hits) OVER () AS DOUBLE) AS share, n_items,
       row_number() OVER (ORDER BY hits DESC, grp) AS rnk
FROM per
