-- Items that are equal after Unicode NFC normalisation and lower-casing but are written
-- in several ways: hits over all spellings, number of spellings, sorted spellings.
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
per_item AS (
    SELECT item, count(*) AS cnt FROM hits GROUP BY item
)
SELECT lower(nfc_normalize(item)) AS item_key, CAST(sum(cnt) AS BIGINT) AS hits,
    count(*) AS n_spellings, list_sort(list(item)) AS spellings
FROM per_item
GROUP BY lower(nfc_normalize(item))
HAVING count(*) >= 2

