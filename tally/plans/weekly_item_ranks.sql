-- Hits and rank of every item of a group in a week (from Monday, UTC) and in the week before it.
WITH once AS (SELECT DISTINCT * FROM access_log WHERE hit_ts IS NOT NULL AND contains(line, '/')),
hits AS (
    SELECT hit_ts, arrived_at, split_part(host, '.', 1) AS grp, lower(split_part(host, '.', 1)) AS subject,
        regexp_extract(line, '[^/]*$') AS item
    FROM (
        SELECT *, regexp_extract(regexp_extract(line, '^((?s).*)/', 1),
            '^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)', 1) AS host
        FROM once
    )
    WHERE host <> ''
),
counts AS (
    SELECT CAST(date_trunc('week', hit_ts) AS DATE) AS week, grp, item, count(*) AS cnt FROM hits GROUP BY ALL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY week, grp ORDER BY cnt DESC, item) AS rnk FROM counts
),
compared AS (
    SELECT coalesce(this.week, CAST(last.week + INTERVAL 7 DAY AS DATE)) AS week,
        coalesce(this.grp, last.grp) AS grp, coalesce(this.item, last.item) AS item,
        coalesce(this.cnt, 0) AS cnt, coalesce(last.cnt, 0) AS prev_cnt, this.rnk AS rnk, last.rnk AS prev_rnk
    FROM ranked this FULL JOIN ranked last
    ON this.week = last.week + INTERVAL 7 DAY AND this.grp = last.grp AND this.item = last.item
)
SELECT * FROM compared
WHERE week > (SELECT min(week) FROM counts) AND week <= (SELECT max(week) FROM counts)
