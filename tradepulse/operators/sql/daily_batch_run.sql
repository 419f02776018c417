-- Row counts of the four tables published by the 20240401 batch.
WITH c AS (SELECT event_id, "user".id AS user_id, action, CASE WHEN regexp_full_match("timestamp", '\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2}') THEN try_strptime("timestamp", '%d/%m/%Y %H:%M:%S') END AS et, CASE WHEN contains(url, '://') THEN url ELSE 'https://' || url END AS cu FROM web_events),
p AS (SELECT *, string_split(cu, '/')[3] AS host FROM c),
hourly AS (SELECT strftime(et, '%Y%m%d%H'), string_split(host, '.')[2] || '.' || string_split(host, '.')[3],
                  string_split(cu, '/')[4], action FROM p GROUP BY ALL),
months AS (SELECT DISTINCT strftime(et, '%Y%m') AS month_bucket FROM p WHERE contains(cu, '/find/')),
carried AS (SELECT * FROM trade_snapshot s WHERE ds = '20240331'
            AND NOT EXISTS (SELECT 1 FROM months m WHERE m.month_bucket IS NOT DISTINCT FROM s.month_bucket))
SELECT 'user_details' AS table_name, (SELECT count(*) FROM web_events) AS row_count
UNION ALL SELECT 'activity_details', (SELECT count(*) FROM hourly)
UNION ALL SELECT 'trade_demand', (SELECT count(*) FROM months)
UNION ALL SELECT 's_trade_demand_df', (SELECT count(*) FROM months) + (SELECT count(*) FROM carried)
