-- '=' + per slice ('=' + subjects in id order), slices 0 and 1 in order.
WITH s AS (SELECT subject, row_number() OVER (ORDER BY subject_id) - 1 AS pos, count(*) OVER () AS n FROM subjects),
b AS (SELECT subject, pos, ((pos + 1) * 2 - 1) // n AS bucket FROM s),
parts AS (SELECT bucket, '=' || string_agg(subject, '' ORDER BY pos) AS part FROM b GROUP BY bucket),
slices AS (SELECT range AS bucket FROM range(2))
SELECT '=' || string_agg(coalesce(part, '='), '' ORDER BY slices.bucket) AS folded
FROM slices LEFT JOIN parts ON parts.bucket = slices.bucket
