-- Visits, single-event visits and bounce rate per site and month of the visit's first event.
WITH e AS (SELECT "user".session_id AS session_id, CASE WHEN regexp_full_match("timestamp", '\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2}') THEN try_strptime("timestamp", '%d/%m/%Y %H:%M:%S') END AS et,
                  string_split(string_split(CASE WHEN contains(url, '://') THEN url ELSE 'https://' || url END, '/')[3], '.') AS lb FROM web_events),
k AS (SELECT session_id, et, lb[2] || '.' || lb[3] AS site FROM e WHERE session_id IS NOT NULL AND et IS NOT NULL),
f AS (SELECT session_id, count(*) OVER (PARTITION BY session_id) AS events,
             row_number() OVER (PARTITION BY session_id ORDER BY et, site ASC NULLS LAST) AS rn, et, site FROM k)
SELECT strftime(et, '%Y%m') AS month_bucket, site AS url_level1, count(*) AS visits,
       count(*) FILTER (WHERE events = 1) AS bounces, count(*) FILTER (WHERE events = 1) / count(*) AS bounce_rate
FROM f WHERE rn = 1 GROUP BY ALL
