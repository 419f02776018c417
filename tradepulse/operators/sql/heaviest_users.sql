-- The ten accounts with the most events.
WITH c AS (SELECT "user".id AS user_id, count(*) AS events FROM web_events WHERE "user".id IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY events DESC, user_id) AS INTEGER) AS user_rank, user_id, events
FROM c ORDER BY events DESC, user_id LIMIT 10
