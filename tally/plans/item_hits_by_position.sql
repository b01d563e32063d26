-- Item hits with their 1-based position by hits descending, then item.
WITH counts AS (
    SELECT regexp_extract(line, '[^/]*$') AS item, count(*) AS cnt
    FROM access_log WHERE line IS NOT NULL GROUP BY 1
)
SELECT row_number() OVER (ORDER BY cnt DESC, item) AS pos, item, cnt
FROM counts ORDER BY pos
