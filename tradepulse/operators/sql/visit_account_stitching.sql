-- Every event with its own account, or the only one its visit names.
WITH e AS (SELECT event_id, "user".session_id AS session_id, "user".id AS user_id, CASE WHEN trim("user".id, ' ') NOT IN ('', 'anonymous') THEN trim("user".id, ' ') END AS own FROM web_events),
v AS (SELECT session_id, min(own) AS only_one FROM e WHERE session_id IS NOT NULL GROUP BY session_id HAVING count(DISTINCT own) = 1)
SELECT event_id, session_id, user_id, coalesce(own, only_one) AS account, own IS NULL AND only_one IS NOT NULL AS stitched
FROM e LEFT JOIN v USING (session_id)
