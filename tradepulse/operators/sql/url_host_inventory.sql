-- Hosts with site label, events and rows whose URL lacked a scheme.
WITH c AS (SELECT url, string_split(CASE WHEN contains(url, '://') THEN url ELSE 'https://' || url END, '/')[3] AS host FROM web_events)
SELECT host, string_split(host, '.')[2] || '.' || string_split(host, '.')[3] AS url_level1,
       count(*) AS events, count(*) FILTER (WHERE url IS NOT NULL AND NOT contains(url, '://')) AS no_scheme_rows
FROM c GROUP BY host
