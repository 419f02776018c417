-- Monthly trade search frequency against the previous calendar month.
WITH s AS (SELECT event_id, "user".id AS user_id, "user".session_id AS session_id, strftime(CASE WHEN regexp_full_match("timestamp", '\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2}') THEN try_strptime("timestamp", '%d/%m/%Y %H:%M:%S') END, '%Y%m') AS month_bucket, string_split(CASE WHEN contains(url, '://') THEN url ELSE 'https://' || url END, '/')[5] AS trade, string_split(string_split(CASE WHEN contains(url, '://') THEN url ELSE 'https://' || url END, '/')[3], '.')[2] || '.' || string_split(string_split(CASE WHEN contains(url, '://') THEN url ELSE 'https://' || url END, '/')[3], '.')[3] AS url_level1 FROM web_events WHERE contains(CASE WHEN contains(url, '://') THEN url ELSE 'https://' || url END, '/find/')),
f AS (SELECT trade, month_bucket, count(user_id) AS search_frequency FROM s
      WHERE trade IS NOT NULL AND month_bucket IS NOT NULL GROUP BY ALL)
SELECT a.trade, a.month_bucket, a.search_frequency, b.search_frequency AS prev_frequency,
       a.search_frequency - b.search_frequency AS change
FROM f a LEFT JOIN f b ON a.trade = b.trade
  AND b.month_bucket = strftime(strptime(a.month_bucket || '01', '%Y%m%d') - INTERVAL 1 MONTH, '%Y%m')
