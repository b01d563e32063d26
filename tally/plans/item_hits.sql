-- Hits per item (text after the last '/'), every non-null line, most visited first.
SELECT regexp_extract(line, '[^/]*$') AS item, count(*) AS cnt
FROM access_log
WHERE line IS NOT NULL
GROUP BY 1
ORDER BY cnt DESC, item
