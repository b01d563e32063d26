-- Top 3 items of each featured subject, in featured order.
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
featured AS (SELECT featured_rank, subject FROM subjects WHERE featured_rank IS NOT NULL),
counts AS (
    SELECT f.featured_rank, h.grp, h.item, count(*) AS cnt
    FROM hits h JOIN featured f ON h.grp = f.subject
    GROUP BY f.featured_rank, h.grp, h.item
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY grp ORDER BY cnt DESC, item) AS rnk
    FROM counts
)
SELECT featured_rank, grp, item, cnt, rnk FROM ranked WHERE rnk <= 3 ORDER BY featured_rank, rnk
