-- The keyed event table after merging landing day 2024-03-15: latest copy per event id.
WITH r AS (SELECT event_id, "user".session_id AS session_id, "user".id AS user_id, "user".ip AS ip, action, url,
                  "timestamp", landed_at, source_file,
                  row_number() OVER (PARTITION BY event_id ORDER BY landed_at DESC, source_file NULLS FIRST, action NULLS FIRST,
                      url NULLS FIRST, "timestamp" NULLS FIRST, "user".id NULLS FIRST, "user".session_id NULLS FIRST,
                      "user".ip NULLS FIRST) AS rn
           FROM web_events WHERE event_id IS NOT NULL AND landed_at < TIMESTAMPTZ '2024-03-16 00:00:00+00')
SELECT event_id, session_id, user_id, ip, action, url, "timestamp", timezone('UTC', landed_at) AS landed_at, source_file
FROM r WHERE rn = 1
