-- Per (grp, item): valid lines (copies included), rank in the group by cnt descending
-- then item, share of the group's lines and the cumulative share down to this rank.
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
SELECT grp, item, cnt,
    row_number() OVER (PARTITION BY grp ORDER BY cnt DESC, item) AS rnk,
    cnt / sum(cnt) OVER (PARTITION BY grp) AS share,
    sum(cnt) OVER (PARTITION BY grp ORDER BY cnt DESC, item ROWS UNBOUNDED PRECEDING)
        / sum(cnt) OVER (PARTITION BY grp) AS cum_share,
    CAST(sum(cnt) OVER (PARTITION BY grp) AS BIGINT) AS group_hits,
    count(*) OVER (PARTITION BY grp) AS n_items
FROM counts
