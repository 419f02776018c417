-- Sessions rebuilt per account with a 30-minute inactivity gap.
WITH e AS (SELECT "user".id AS user_id, CASE WHEN regexp_full_match("timestamp", '\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2}') THEN try_strptime("timestamp", '%d/%m/%Y %H:%M:%S') END AS et FROM web_events),
k AS (SELECT user_id, et FROM e WHERE user_id IS NOT NULL AND et IS NOT NULL),
g AS (SELECT *, lag(et) OVER (PARTITION BY user_id ORDER BY et) AS prev FROM k),
n AS (SELECT *, sum(CASE WHEN prev IS NULL OR epoch(et) - epoch(prev) > 1800 THEN 1 ELSE 0 END)
                  OVER (PARTITION BY user_id ORDER BY et ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sno FROM g)
SELECT user_id, min(et) AS session_start, max(et) AS session_end, count(*) AS events FROM n GROUP BY user_id, sno
