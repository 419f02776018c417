-- Events, distinct users and search events per site and section.
WITH c AS (SELECT "user".id AS user_id, CASE WHEN contains(url, '://') THEN url ELSE 'https://' || url END AS cu FROM web_events),
p AS (SELECT *, string_split(cu, '/')[3] AS host FROM c)
SELECT string_split(host, '.')[2] || '.' || string_split(host, '.')[3] AS url_level1,
       string_split(cu, '/')[4] AS url_level2,
       count(*) AS events, count(DISTINCT user_id) AS users,
       count(*) FILTER (WHERE contains(cu, '/find/')) AS search_events
FROM p GROUP BY ALL
