-- Item hits written as '(item,cnt)' lines with their 0-based position.
WITH counts AS (
    SELECT regexp_extract(line, '[^/]*$') AS item, count(*) AS cnt
    FROM access_log WHERE line IS NOT NULL GROUP BY 1
)
SELECT row_number() OVER (ORDER BY cnt DESC, item) - 1 AS pos,
       '(' || item || ',' || CAST(cnt AS VARCHAR) || ')' AS line
FROM counts
