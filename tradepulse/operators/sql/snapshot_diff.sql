-- Month-by-month comparison of partitions 20240330 and 20240331.
WITH o AS (SELECT month_bucket, trade, search_frequency FROM trade_snapshot WHERE ds = '20240330'),
n AS (SELECT month_bucket, trade, search_frequency FROM trade_snapshot WHERE ds = '20240331')
SELECT CASE WHEN o.search_frequency IS NOT NULL THEN o.month_bucket ELSE n.month_bucket END AS month_bucket,
       o.trade AS old_trade, o.search_frequency AS old_frequency, n.trade AS new_trade, n.search_frequency AS new_frequency,
       CASE WHEN o.search_frequency IS NULL THEN 'added' WHEN n.search_frequency IS NULL THEN 'removed'
            WHEN o.trade IS NOT DISTINCT FROM n.trade AND o.search_frequency = n.search_frequency THEN 'same'
            ELSE 'changed' END AS change
FROM o FULL OUTER JOIN n ON o.month_bucket IS NOT DISTINCT FROM n.month_bucket
