-- Moves between site sections within visits, with entries and exits.
WITH e AS (SELECT "user".session_id AS s, CASE WHEN regexp_full_match("timestamp", '\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2}') THEN try_strptime("timestamp", '%d/%m/%Y %H:%M:%S') END AS t, coalesce(string_split(CASE WHEN contains(url, '://') THEN url ELSE 'https://' || url END, '/')[4], '') AS section FROM web_events WHERE url IS NOT NULL),
p AS (SELECT s, t, section, lag(section) OVER w AS before FROM e WHERE s IS NOT NULL AND t IS NOT NULL WINDOW w AS (PARTITION BY s ORDER BY t, section)),
steps AS (SELECT * FROM p WHERE before IS DISTINCT FROM section),
moves AS (SELECT before AS from_section, section AS to_section FROM steps
          UNION ALL SELECT arg_max(section, (t, section)), NULL FROM steps GROUP BY s)
SELECT from_section, to_section, count(*) AS transitions FROM moves GROUP BY ALL
