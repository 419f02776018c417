-- Per trade: visits that searched it and visits that went on to a claim or quote request.
WITH e AS (SELECT "user".session_id AS session_id, action, epoch(CASE WHEN regexp_full_match("timestamp", '\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2}') THEN try_strptime("timestamp", '%d/%m/%Y %H:%M:%S') END) AS t, CASE WHEN contains(url, '://') THEN url ELSE 'https://' || url END AS cu FROM web_events),
k AS (SELECT * FROM e WHERE session_id IS NOT NULL AND t IS NOT NULL),
s AS (SELECT session_id, string_split(cu, '/')[5] AS trade, min(t) AS first_search FROM k
      WHERE contains(cu, '/find/') AND string_split(cu, '/')[5] IS NOT NULL GROUP BY ALL),
c AS (SELECT session_id, max(t) AS last_conv FROM k WHERE action IN ('claim', 'quote_request') GROUP BY 1),
j AS (SELECT s.trade, coalesce(c.last_conv >= s.first_search, false) AS conv FROM s LEFT JOIN c USING (session_id))
SELECT trade, count(*) AS searching_sessions, count(*) FILTER (WHERE conv) AS converting_sessions,
       count(*) FILTER (WHERE conv) / count(*) AS conversion_rate
FROM j GROUP BY trade
