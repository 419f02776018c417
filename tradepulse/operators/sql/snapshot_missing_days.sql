-- Run dates with no partition between the first and last published dates.
WITH d AS (SELECT DISTINCT strptime(ds, '%Y%m%d')::DATE AS d FROM trade_snapshot),
b AS (SELECT min(d) AS lo, max(d) AS hi FROM d),
g AS (SELECT CAST(unnest(generate_series(lo + 1, hi - 1, INTERVAL 1 DAY)) AS DATE) AS d FROM b WHERE hi - lo > 1)
SELECT strftime(d, '%Y%m%d') AS ds FROM g WHERE d NOT IN (SELECT d FROM d)
