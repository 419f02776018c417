-- Each month's most-searched trade; ties to the smallest trade, null last.
WITH s AS (SELECT event_id, "user".id AS user_id, "user".session_id AS session_id, strftime(CASE WHEN regexp_full_match("timestamp", '\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2}') THEN try_strptime("timestamp", '%d/%m/%Y %H:%M:%S') END, '%Y%m') AS month_bucket, string_split(CASE WHEN contains(url, '://') THEN url ELSE 'https://' || url END, '/')[5] AS trade, string_split(string_split(CASE WHEN contains(url, '://') THEN url ELSE 'https://' || url END, '/')[3], '.')[2] || '.' || string_split(string_split(CASE WHEN contains(url, '://') THEN url ELSE 'https://' || url END, '/')[3], '.')[3] AS url_level1 FROM web_events WHERE contains(CASE WHEN contains(url, '://') THEN url ELSE 'https://' || url END, '/find/')),
f AS (SELECT month_bucket, trade, count(user_id) AS search_frequency FROM s GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY month_bucket ORDER BY search_frequency DESC, trade ASC NULLS LAST) AS rn FROM f)
SELECT month_bucket, trade, search_frequency FROM r WHERE rn = 1
