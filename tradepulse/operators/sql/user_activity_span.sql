-- Per account: events, first and last event time and active days.
WITH e AS (SELECT "user".id AS user_id, CASE WHEN regexp_full_match("timestamp", '\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2}') THEN try_strptime("timestamp", '%d/%m/%Y %H:%M:%S') END AS et FROM web_events WHERE "user".id IS NOT NULL)
SELECT user_id, count(*) AS events, min(et) AS first_event_time, max(et) AS last_event_time,
       count(DISTINCT CAST(et AS DATE)) AS active_days
FROM e GROUP BY user_id
