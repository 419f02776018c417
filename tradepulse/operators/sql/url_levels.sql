-- URL levels and search flag of every distinct URL.
WITH u AS (SELECT DISTINCT url FROM web_events),
c AS (SELECT url, CASE WHEN contains(url, '://') THEN url ELSE 'https://' || url END AS cleansed_url FROM u),
p AS (SELECT url, cleansed_url, string_split(cleansed_url, '/')[3] AS host,
             string_split(cleansed_url, '/')[4] AS url_level2, string_split(cleansed_url, '/')[5] AS url_level3
      FROM c)
SELECT url, cleansed_url, host,
       string_split(host, '.')[2] || '.' || string_split(host, '.')[3] AS url_level1,
       url_level2, url_level3, coalesce(contains(cleansed_url, '/find/'), false) AS is_search
FROM p
