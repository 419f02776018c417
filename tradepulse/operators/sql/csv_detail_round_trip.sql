-- Event detail read back from its CSV table: the text NULL reads back as null.
WITH c AS (SELECT "user".id AS user_id, "timestamp" AS time_stamp, action, CASE WHEN contains(url, '://') THEN url ELSE 'https://' || url END AS cu FROM web_events),
p AS (SELECT *, string_split(cu, '/')[3] AS host FROM c)
SELECT user_id, time_stamp,
       string_split(host, '.')[2] || '.' || string_split(host, '.')[3] AS url_level1,
       string_split(cu, '/')[4] AS url_level2, string_split(cu, '/')[5] AS url_level3,
       action AS activity
FROM p
