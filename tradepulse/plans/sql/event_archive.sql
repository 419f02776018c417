-- Landed events by the date they happened on and the file they came in.
SELECT CAST(CASE WHEN regexp_full_match("timestamp", '\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2}') THEN try_strptime("timestamp", '%d/%m/%Y %H:%M:%S') END AS DATE) AS event_date,
       source_file, count(*) AS events
FROM web_events
GROUP BY ALL
