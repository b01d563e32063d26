-- Items of each group whose rank by valid lines (copies included) is at most 3;
-- rank = 1 + items of the group with more lines, so ties with the third are kept.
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
counts AS (
    SELECT grp, item, count(*) AS cnt FROM hits GROUP BY grp, item
)
SELECT grp, item, cnt, rnk FROM (
    SELECT *, rank() OVER (PARTITION BY grp ORDER BY cnt DESC) AS rnk FROM counts
) WHERE rnk <= 3

