-- Per UTC arrival day, each record once: records, records that arrived more than an hour
-- after their hit, records without hit_ts, late share, largest delay in hours, and the
-- sorted collectors ('col-...' folder of src_file) that delivered at least one late record.
WITH once AS (SELECT DISTINCT rec_id, src_file, hit_ts, arrived_at FROM access_log),
marked AS (
    SELECT
        DATE '1970-01-01' + CAST(floor(epoch_us(arrived_at) / 86400000000) AS INTEGER) AS arrival_day,
        regexp_extract(src_file, '(?:^|/)(col-[^/]*)/', 1) AS collector,
        epoch_us(arrived_at) - epoch_us(hit_ts) AS delay_us
    FROM once
)
SELECT arrival_day,
    count(*) AS records,
    count(*) FILTER (WHERE delay_us > 3600000000) AS late,
    count(*) FILTER (WHERE delay_us IS NULL) AS no_hit_ts,
    count(*) FILTER (WHERE delay_us > 3600000000) / count(*) AS late_share,
    max(delay_us) / CAST(3600000000 AS DOUBLE) AS max_delay_hours,
    coalesce(list_sort(list_distinct(list(collector) FILTER (WHERE delay_us > 3600000000 AND collector <> ''))),
             CAST([] AS VARCHAR[])) AS late_collectors
FROM marked
GROUP BY arrival_day
