-- Per landing file: rows and each kind of tolerated defect.
WITH ids AS (SELECT event_id, count(*) AS n FROM web_events WHERE event_id IS NOT NULL GROUP BY 1),
e AS (SELECT w.*, CASE WHEN regexp_full_match("timestamp", '\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2}') THEN try_strptime("timestamp", '%d/%m/%Y %H:%M:%S') END AS et, coalesce(ids.n, 0) AS idn FROM web_events w LEFT JOIN ids USING (event_id))
SELECT source_file, count(*) AS rows,
       count(*) FILTER (WHERE event_id IS NULL) AS null_event_id,
       count(*) FILTER (WHERE "user".id IS NULL) AS null_user_id,
       count(*) FILTER (WHERE et IS NULL) AS unreadable_time,
       count(*) FILTER (WHERE url IS NULL) AS null_url,
       count(*) FILTER (WHERE url IS NOT NULL AND NOT contains(url, '://')) AS no_scheme_url,
       count(*) FILTER (WHERE idn > 1) AS repeated_id_rows
FROM e GROUP BY source_file
