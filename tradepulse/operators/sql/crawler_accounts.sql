-- Accounts with at least 1% of all events, with active hours and events per active hour.
WITH e AS (SELECT "user".id AS user_id, epoch(CASE WHEN regexp_full_match("timestamp", '\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2}') THEN try_strptime("timestamp", '%d/%m/%Y %H:%M:%S') END) AS t FROM web_events),
u AS (SELECT user_id, count(*) AS events, count(DISTINCT floor(t / 3600)) AS active_hours FROM e
      WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT user_id, events, active_hours, events / active_hours AS events_per_active_hour,
       events / (SELECT count(*) FROM web_events) AS share_of_events
FROM u WHERE events / (SELECT count(*) FROM web_events) >= 0.01
