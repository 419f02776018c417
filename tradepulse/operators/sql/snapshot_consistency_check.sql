-- Published snapshot rows against a replay of the daily merge over the landing files:
-- for each published run date and month, the winner of the latest batch on or before it.
WITH s AS (SELECT strptime(regexp_extract(source_file, '^events_(\d{8})\.jsonl$', 1), '%Y%m%d')::DATE AS bd,
                  "user".id AS user_id, strftime(CASE WHEN regexp_full_match("timestamp", '\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2}') THEN try_strptime("timestamp", '%d/%m/%Y %H:%M:%S') END, '%Y%m') AS month_bucket, string_split(CASE WHEN contains(url, '://') THEN url ELSE 'https://' || url END, '/')[5] AS trade
           FROM web_events WHERE contains(CASE WHEN contains(url, '://') THEN url ELSE 'https://' || url END, '/find/') AND regexp_matches(source_file, '^events_\d{8}\.jsonl$')),
f AS (SELECT bd, month_bucket, trade, count(user_id) AS search_frequency FROM s GROUP BY ALL),
w AS (SELECT bd, coalesce(month_bucket, '<none>') AS mkey, month_bucket, trade, search_frequency
      FROM (SELECT *, row_number() OVER (PARTITION BY bd, month_bucket ORDER BY search_frequency DESC, trade ASC NULLS LAST) AS rn FROM f)
      WHERE rn = 1),
pub_days AS (SELECT DISTINCT ds, strptime(ds, '%Y%m%d')::DATE AS d FROM trade_snapshot),
grid AS (SELECT ds, d, mkey FROM pub_days, (SELECT DISTINCT mkey FROM w)),
r AS (SELECT g.ds, w.month_bucket, w.trade, w.search_frequency FROM grid g ASOF JOIN w ON g.mkey = w.mkey AND g.d >= w.bd),
p AS (SELECT ds, month_bucket, trade, search_frequency FROM trade_snapshot)
SELECT coalesce(p.ds, r.ds) AS ds,
       CASE WHEN p.ds IS NOT NULL THEN p.month_bucket ELSE r.month_bucket END AS month_bucket,
       p.trade AS published_trade, p.search_frequency AS published_frequency,
       r.trade AS replayed_trade, r.search_frequency AS replayed_frequency,
       CASE WHEN r.ds IS NULL THEN 'only_published' WHEN p.ds IS NULL THEN 'only_replayed'
            WHEN p.trade IS NOT DISTINCT FROM r.trade AND p.search_frequency = r.search_frequency THEN 'match'
            ELSE 'different' END AS status
FROM p FULL OUTER JOIN r ON p.ds = r.ds AND p.month_bucket IS NOT DISTINCT FROM r.month_bucket
