-- Each claim with the last trade search before it in its visit.
WITH e AS (SELECT row_number() OVER () AS n, event_id, "user".session_id AS session_id, CASE WHEN regexp_full_match("timestamp", '\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2}') THEN try_strptime("timestamp", '%d/%m/%Y %H:%M:%S') END AS t, action, CASE WHEN contains(url, '://') THEN url ELSE 'https://' || url END AS cu FROM web_events),
s AS (SELECT session_id, t, min(string_split(cu, '/')[5]) AS trade FROM e WHERE contains(cu, '/find/') AND session_id IS NOT NULL AND t IS NOT NULL GROUP BY ALL),
c AS (SELECT * FROM e WHERE action IN ('claim', 'quote_request'))
SELECT c.event_id, c.session_id, c.t AS claimed_at, s.trade, s.t AS searched_at
FROM c ASOF LEFT JOIN s ON c.session_id = s.session_id AND c.t >= s.t
