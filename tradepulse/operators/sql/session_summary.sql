-- Summary of each logged visit.
WITH e AS (SELECT "user".session_id AS session_id, "user".id AS user_id, url, action, CASE WHEN regexp_full_match("timestamp", '\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2}') THEN try_strptime("timestamp", '%d/%m/%Y %H:%M:%S') END AS et,
                  coalesce(contains(CASE WHEN contains(url, '://') THEN url ELSE 'https://' || url END, '/find/'), false) AS searched
           FROM web_events WHERE "user".session_id IS NOT NULL)
SELECT session_id, min(user_id) AS user_id, count(*) AS events, min(et) AS first_event_time,
       max(et) AS last_event_time, CAST(epoch(max(et)) - epoch(min(et)) AS BIGINT) AS duration_seconds,
       count(DISTINCT url) AS distinct_urls, bool_or(searched) AS searched,
       coalesce(bool_or(action = 'claim'), false) AS claimed
FROM e GROUP BY session_id
