-- Pairs of trades that the same accounts searched for.
WITH s AS (SELECT DISTINCT CASE WHEN trim("user".id, ' ') NOT IN ('', 'anonymous') THEN trim("user".id, ' ') END AS account, string_split(CASE WHEN contains(url, '://') THEN url ELSE 'https://' || url END, '/')[5] AS trade FROM web_events WHERE contains(CASE WHEN contains(url, '://') THEN url ELSE 'https://' || url END, '/find/')),
w AS (SELECT * FROM s WHERE account IS NOT NULL AND trade != ''),
n AS (SELECT trade, count(*) AS accounts FROM w GROUP BY trade)
SELECT a.trade, b.trade AS other_trade, any_value(na.accounts) AS trade_accounts, any_value(nb.accounts) AS other_accounts, count(*) AS both_accounts,
       count(*) * (SELECT count(DISTINCT account) FROM w) / (any_value(na.accounts) * any_value(nb.accounts)) AS lift
FROM w a JOIN w b ON a.account = b.account AND a.trade < b.trade JOIN n na ON na.trade = a.trade JOIN n nb ON nb.trade = b.trade
GROUP BY a.trade, b.trade
