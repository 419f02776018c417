-- Rows of partition 20240325, without ds.
SELECT month_bucket, trade, search_frequency FROM trade_snapshot WHERE ds = '20240325'
