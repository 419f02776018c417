-- Monthly searches per trade and location from location search pages.
WITH p AS (SELECT strftime(CASE WHEN regexp_full_match("timestamp", '\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2}') THEN try_strptime("timestamp", '%d/%m/%Y %H:%M:%S') END, '%Y%m') AS month_bucket, string_split(CASE WHEN contains(url, '://') THEN url ELSE 'https://' || url END, '/') AS pc FROM web_events)
SELECT month_bucket, pc[5] AS trade, pc[6] AS location, count(*) AS searches
FROM p WHERE pc[4] = 'find' AND pc[6] IS NOT NULL AND pc[6] <> '' AND month_bucket IS NOT NULL
GROUP BY ALL
