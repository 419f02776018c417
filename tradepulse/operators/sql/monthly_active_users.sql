-- Distinct active accounts per month and site.
WITH e AS (SELECT "user".id AS user_id, strftime(CASE WHEN regexp_full_match("timestamp", '\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2}') THEN try_strptime("timestamp", '%d/%m/%Y %H:%M:%S') END, '%Y%m') AS month_bucket,
                  string_split(string_split(CASE WHEN contains(url, '://') THEN url ELSE 'https://' || url END, '/')[3], '.') AS lb FROM web_events)
SELECT month_bucket, lb[2] || '.' || lb[3] AS url_level1, count(DISTINCT user_id) AS active_users
FROM e WHERE month_bucket IS NOT NULL GROUP BY ALL
