-- Rows of the newest snapshot partition.
SELECT ds, month_bucket, trade, search_frequency FROM trade_snapshot WHERE ds = (SELECT max(ds) FROM trade_snapshot)
