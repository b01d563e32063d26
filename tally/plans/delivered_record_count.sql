-- Number of delivered records.
SELECT count(*) AS cnt FROM access_log
