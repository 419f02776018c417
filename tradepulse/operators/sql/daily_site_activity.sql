-- Events and distinct users per event date and site.
WITH c AS (SELECT "user".id AS user_id, CASE WHEN regexp_full_match("timestamp", '\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2}') THEN try_strptime("timestamp", '%d/%m/%Y %H:%M:%S') END AS et, CASE WHEN contains(url, '://') THEN url ELSE 'https://' || url END AS cu FROM web_events),
p AS (SELECT *, string_split(cu, '/')[3] AS host FROM c)
SELECT CAST(et AS DATE) AS event_date,
       string_split(host, '.')[2] || '.' || string_split(host, '.')[3] AS url_level1,
       count(*) AS events, count(DISTINCT user_id) AS users
FROM p GROUP BY ALL
