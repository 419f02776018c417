-- Periods in which a month kept its leading trade and count, from one published day to the next.
WITH d AS (SELECT ds, row_number() OVER (ORDER BY ds) AS day_no FROM (SELECT DISTINCT ds FROM trade_snapshot)),
p AS (SELECT s.*, day_no, lag(day_no) OVER (PARTITION BY month_bucket, trade, search_frequency ORDER BY day_no) AS before FROM trade_snapshot s JOIN d USING (ds)),
r AS (SELECT *, sum(CASE WHEN before = day_no - 1 THEN 0 ELSE 1 END) OVER (PARTITION BY month_bucket, trade, search_frequency ORDER BY day_no) AS run FROM p)
SELECT month_bucket, trade, search_frequency, min(ds) AS valid_from, max(ds) AS valid_to, count(*) AS published_days
FROM r GROUP BY month_bucket, trade, search_frequency, run
