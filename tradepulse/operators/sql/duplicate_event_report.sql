-- Event ids that landed more than once.
SELECT event_id, count(*) AS copies,
       count(DISTINCT struct_pack(s := "user".session_id, i := "user".id, p := "user".ip, a := action, u := url, t := "timestamp")) AS versions,
       count(DISTINCT source_file) AS files, timezone('UTC', min(landed_at)) AS first_landed_at, timezone('UTC', max(landed_at)) AS last_landed_at
FROM web_events WHERE event_id IS NOT NULL GROUP BY event_id HAVING count(*) > 1
