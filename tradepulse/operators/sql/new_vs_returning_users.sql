-- Per day, active accounts split into first-time and returning.
WITH e AS (SELECT DISTINCT "user".id AS user_id, CAST(CASE WHEN regexp_full_match("timestamp", '\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2}') THEN try_strptime("timestamp", '%d/%m/%Y %H:%M:%S') END AS DATE) AS d FROM web_events),
k AS (SELECT *, min(d) OVER (PARTITION BY user_id) AS first_d FROM e WHERE user_id IS NOT NULL AND d IS NOT NULL)
SELECT d AS event_date, count(*) AS active_users, count(*) FILTER (WHERE d = first_d) AS new_users,
       count(*) - count(*) FILTER (WHERE d = first_d) AS returning_users
FROM k GROUP BY d
