-- Per group, its top 3 items as a ranked list.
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
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY grp ORDER BY cnt DESC, item) AS rnk
    FROM counts
)
SELECT grp, list(struct_pack(rnk := rnk, item := item, cnt := cnt) ORDER BY rnk) AS top
FROM ranked WHERE rnk <= 3 GROUP BY grp
