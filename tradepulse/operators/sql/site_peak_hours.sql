-- Peak hour of day per site and event date, with its share of the day's events.
WITH e AS (SELECT CASE WHEN regexp_full_match("timestamp", '\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2}') THEN try_strptime("timestamp", '%d/%m/%Y %H:%M:%S') END AS et, string_split(string_split(CASE WHEN contains(url, '://') THEN url ELSE 'https://' || url END, '/')[3], '.') AS lb FROM web_events),
h AS (SELECT CAST(et AS DATE) AS event_date, lb[2] || '.' || lb[3] AS url_level1, strftime(et, '%H') AS peak_hour,
             count(*) AS peak_events FROM e WHERE et IS NOT NULL GROUP BY ALL),
r AS (SELECT *, sum(peak_events) OVER (PARTITION BY event_date, url_level1) AS day_events,
             row_number() OVER (PARTITION BY event_date, url_level1 ORDER BY peak_events DESC, peak_hour) AS rn FROM h)
SELECT event_date, url_level1, peak_hour, peak_events, CAST(day_events AS BIGINT) AS day_events,
       peak_events / day_events AS peak_share
FROM r WHERE rn = 1
