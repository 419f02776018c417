-- Monthly retention of accounts by the month they were first seen.
WITH e AS (SELECT DISTINCT "user".id AS user_id, strftime(CASE WHEN regexp_full_match("timestamp", '\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2}') THEN try_strptime("timestamp", '%d/%m/%Y %H:%M:%S') END, '%Y%m') AS m FROM web_events),
k AS (SELECT * FROM e WHERE user_id IS NOT NULL AND m IS NOT NULL),
c AS (SELECT *, min(m) OVER (PARTITION BY user_id) AS cohort_month FROM k),
o AS (SELECT cohort_month, CAST((CAST(m[1:4] AS INT) * 12 + CAST(m[5:6] AS INT))
             - (CAST(cohort_month[1:4] AS INT) * 12 + CAST(cohort_month[5:6] AS INT)) AS INTEGER) AS month_offset FROM c),
a AS (SELECT cohort_month, month_offset, count(*) AS active_users FROM o GROUP BY ALL)
SELECT *, sum(CASE WHEN month_offset = 0 THEN active_users END) OVER (PARTITION BY cohort_month)::BIGINT AS cohort_size FROM a
