-- Per landing day: late rows, rows without a readable time and the worst delay.
WITH e AS (SELECT CAST(timezone('UTC', landed_at) AS DATE) AS landing_date,
                  epoch_us(landed_at) - epoch_us(CASE WHEN regexp_full_match("timestamp", '\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2}') THEN try_strptime("timestamp", '%d/%m/%Y %H:%M:%S') END) AS dus FROM web_events)
SELECT landing_date, count(*) AS rows, count(*) FILTER (WHERE dus IS NULL) AS unreadable_rows,
       count(*) FILTER (WHERE dus > 86400000000) AS late_rows, CAST(floor(max(dus) / 1000000) AS BIGINT) AS max_delay_seconds
FROM e GROUP BY 1
