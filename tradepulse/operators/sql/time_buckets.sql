-- Parsed event time of every distinct timestamp text.
WITH t AS (SELECT DISTINCT "timestamp" FROM web_events),
e AS (SELECT "timestamp", CASE WHEN regexp_full_match("timestamp", '\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2}') THEN try_strptime("timestamp", '%d/%m/%Y %H:%M:%S') END AS et FROM t)
SELECT "timestamp", CAST(epoch(et) AS BIGINT) AS epoch_seconds,
       strftime(et, '%Y%m%d%H') AS hour_bucket, strftime(et, '%Y%m') AS month_bucket
FROM e
