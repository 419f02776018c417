-- Cleansed URL, host and two path levels of every web event.
WITH c AS (SELECT event_id, url, CASE WHEN contains(url, '://') THEN url ELSE 'https://' || url END AS cleansed_url FROM web_events)
SELECT event_id, url, cleansed_url,
       string_split(cleansed_url, '/')[3] AS host,
       string_split(cleansed_url, '/')[4] AS url_level2,
       string_split(cleansed_url, '/')[5] AS url_level3
FROM c
