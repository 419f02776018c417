-- Partition 20240401: this batch's monthly winners plus 20240331 rows for months it lacks.
WITH s AS (SELECT "user".id AS user_id, strftime(CASE WHEN regexp_full_match("timestamp", '\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2}') THEN try_strptime("timestamp", '%d/%m/%Y %H:%M:%S') END, '%Y%m') AS month_bucket, string_split(CASE WHEN contains(url, '://') THEN url ELSE 'https://' || url END, '/')[5] AS trade FROM web_events WHERE contains(CASE WHEN contains(url, '://') THEN url ELSE 'https://' || url END, '/find/')),
f AS (SELECT month_bucket, trade, count(user_id) AS search_frequency FROM s GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY month_bucket ORDER BY search_frequency DESC, trade ASC NULLS LAST) AS rn FROM f),
n AS (SELECT month_bucket, trade, search_frequency FROM r WHERE rn = 1)
SELECT month_bucket, trade, search_frequency, '20240401' AS ds FROM n
UNION ALL
SELECT month_bucket, trade, search_frequency, '20240401' AS ds FROM trade_snapshot p
WHERE ds = '20240331' AND NOT EXISTS (SELECT 1 FROM n WHERE n.month_bucket IS NOT DISTINCT FROM p.month_bucket)
