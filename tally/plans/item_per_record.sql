-- The item (text after the last '/') of every record; null line gives null.
SELECT rec_id, regexp_extract(line, '[^/]*$') AS item FROM access_log
