-- Next month's searches per trade: least-squares line over the trade's months (zero-filled)
-- from its first search month to the latest month in the data, extended one month and
-- rounded half up, computed exactly in integers.
WITH s AS (SELECT "user".id AS user_id, strftime(CASE WHEN regexp_full_match("timestamp", '\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2}') THEN try_strptime("timestamp", '%d/%m/%Y %H:%M:%S') END, '%Y%m') AS m, string_split(CASE WHEN contains(url, '://') THEN url ELSE 'https://' || url END, '/')[5] AS trade
           FROM web_events WHERE contains(CASE WHEN contains(url, '://') THEN url ELSE 'https://' || url END, '/find/')),
f AS (SELECT trade, CAST(CAST(m[1:4] AS INT) * 12 + CAST(m[5:6] AS INT) - 1 AS HUGEINT) AS x, count(user_id) AS y
      FROM s WHERE trade IS NOT NULL AND m IS NOT NULL GROUP BY ALL),
last AS (SELECT max(x) AS b FROM f),
agg AS (SELECT trade, min(x) AS a, CAST(sum(y) AS HUGEINT) AS sy, CAST(sum(x * y) AS HUGEINT) AS sxy,
               arg_max(y, x) AS ly, max(x) AS lx FROM f GROUP BY trade),
k AS (SELECT agg.*, last.b, last.b - agg.a + 1 AS n FROM agg, last),
sums AS (SELECT *, ((a + b) * n) // 2 AS sx, (b * (b + 1) * (2 * b + 1) - (a - 1) * a * (2 * a - 1)) // 6 AS sxx FROM k),
fit AS (SELECT *, n * sxy - sx * sy AS num, n * sxx - sx * sx AS den FROM sums)
SELECT trade,
       lpad(CAST((b + 1) // 12 AS VARCHAR), 4, '0') || lpad(CAST((b + 1) % 12 + 1 AS VARCHAR), 2, '0') AS forecast_month,
       CAST(greatest(CASE WHEN den = 0 THEN (2 * sy + n) // (2 * n)
                          ELSE (2 * (sy * den - num * sx + num * (b + 1) * n) + n * den) // (2 * n * den) END, 0) AS BIGINT)
         AS forecast_frequency,
       CAST(n AS BIGINT) AS months_observed, CAST(CASE WHEN lx = b THEN ly ELSE 0 END AS BIGINT) AS last_frequency
FROM fit
