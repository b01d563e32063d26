-- One row per space-separated tag of each record.
-- Tags: split on ' '; '' gives [''], only spaces give [], trailing empties drop; null gives none.
WITH toks AS (
    SELECT seq, k,
        CASE WHEN tags = '' THEN ['']
         WHEN rtrim(tags, ' ') = '' THEN []::VARCHAR[]
         ELSE string_split(rtrim(tags, ' '), ' ') END AS t
    FROM pairs WHERE tags IS NOT NULL
),
x AS (SELECT seq, k, unnest(range(len(t))) AS pos, unnest(t) AS tag FROM toks)
SELECT seq, k, CAST(pos AS BIGINT) AS pos, tag FROM x
