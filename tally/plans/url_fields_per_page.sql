-- Host, group and item of every page with a valid url.
-- Valid lines: not null, with a '/', and a non-empty host after the scheme.
WITH parsed AS (
    SELECT *,
        regexp_extract(url, '[^/]*$') AS item,
        CASE WHEN contains(url, '/')
             THEN left(url, length(url) - length(regexp_extract(url, '[^/]*$')) - 1) END AS prefix
    FROM pages
),
fields AS (
    SELECT *,
        regexp_extract(prefix, '^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)', 1) AS host
    FROM parsed
),
hits AS (
    SELECT *, split_part(host, '.', 1) AS grp
    FROM fields
    WHERE url IS NOT NULL AND contains(url, '/') AND host <> ''
)
SELECT page_id, host, grp, item FROM hits
