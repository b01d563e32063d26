-- Subjects keyed by length: per slice '0' + subjects in order, slices joined in order.
WITH s AS (SELECT subject, row_number() OVER (ORDER BY subject_id) - 1 AS pos, count(*) OVER () AS n FROM subjects),
b AS (SELECT subject, pos, ((pos + 1) * 2 - 1) // n AS bucket FROM s),
parts AS (SELECT length(subject) AS k, bucket, '0' || string_agg(subject, '' ORDER BY pos) AS part FROM b GROUP BY 1, 2)
SELECT CAST(k AS BIGINT) AS k, string_agg(part, '' ORDER BY bucket) AS folded FROM parts GROUP BY k
