-- One row per record id; copies are identical, so DISTINCT keeps one.
SELECT DISTINCT rec_id, src_file, line_no, hit_ts, arrived_at, line FROM access_log
