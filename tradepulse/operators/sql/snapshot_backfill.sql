-- Snapshot history for run dates 20231001-20240430: each month's winner from the latest
-- landing-file batch on or before the run date that holds the month.
WITH s AS (SELECT strptime(regexp_extract(source_file, '^events_(\d{8})\.jsonl$', 1), '%Y%m%d')::DATE AS bd,
                  "user".id AS user_id, strftime(CASE WHEN regexp_full_match("timestamp", '\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2}') THEN try_strptime("timestamp", '%d/%m/%Y %H:%M:%S') END, '%Y%m') AS month_bucket, string_split(CASE WHEN contains(url, '://') THEN url ELSE 'https://' || url END, '/')[5] AS trade
           FROM web_events WHERE contains(CASE WHEN contains(url, '://') THEN url ELSE 'https://' || url END, '/find/') AND regexp_matches(source_file, '^events_\d{8}\.jsonl$')),
f AS (SELECT bd, month_bucket, trade, count(user_id) AS search_frequency FROM s
      WHERE bd BETWEEN DATE '2023-10-01' AND DATE '2024-04-30' GROUP BY ALL),
w AS (SELECT bd, coalesce(month_bucket, '<none>') AS mkey, month_bucket, trade, search_frequency
      FROM (SELECT *, row_number() OVER (PARTITION BY bd, month_bucket ORDER BY search_frequency DESC, trade ASC NULLS LAST) AS rn FROM f)
      WHERE rn = 1),
days AS (SELECT CAST(unnest(generate_series(DATE '2023-10-01', DATE '2024-04-30', INTERVAL 1 DAY)) AS DATE) AS d),
grid AS (SELECT d, mkey FROM days, (SELECT DISTINCT mkey FROM w))
SELECT strftime(g.d, '%Y%m%d') AS ds, w.month_bucket, w.trade, w.search_frequency
FROM grid g ASOF JOIN w ON g.mkey = w.mkey AND g.d >= w.bd
