-- Events and distinct users per hour, site, section and action, with the hour's latest landing day.
WITH c AS (SELECT landed_at, event_id, "user".id AS user_id, action, CASE WHEN regexp_full_match("timestamp", '\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2}') THEN try_strptime("timestamp", '%d/%m/%Y %H:%M:%S') END AS et, CASE WHEN contains(url, '://') THEN url ELSE 'https://' || url END AS cu FROM web_events),
p AS (SELECT *, string_split(cu, '/')[3] AS host FROM c),
h AS (SELECT strftime(et, '%Y%m%d%H') AS hour, CAST(max(landed_at) AS DATE) AS rewritten_on FROM c GROUP BY 1)
SELECT strftime(et, '%Y%m%d%H') AS time_bucket,
       string_split(host, '.')[2] || '.' || string_split(host, '.')[3] AS url_level1,
       string_split(cu, '/')[4] AS url_level2, action AS activity,
       count(event_id) AS activity_count, count(DISTINCT user_id) AS user_count, any_value(h.rewritten_on) AS rewritten_on
FROM p JOIN h ON h.hour IS NOT DISTINCT FROM strftime(et, '%Y%m%d%H') GROUP BY ALL
