-- Searches and distinct searchers per trade on run date 20240315 and the day before.
WITH e AS (SELECT strftime(CAST(CASE WHEN regexp_full_match("timestamp", '\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2}') THEN try_strptime("timestamp", '%d/%m/%Y %H:%M:%S') END AS DATE), '%Y%m%d') AS event_ds, string_split(CASE WHEN contains(url, '://') THEN url ELSE 'https://' || url END, '/')[5] AS trade,
                  "user".id AS user_id, CASE WHEN contains(url, '://') THEN url ELSE 'https://' || url END AS cu FROM web_events)
SELECT event_ds, trade, count(*) AS searches, count(DISTINCT user_id) AS users
FROM e WHERE cu LIKE '%/find/%' AND event_ds IN ('20240315', '20240314') GROUP BY ALL
