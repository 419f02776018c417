-- Raw action values with row counts and a trimmed lower-case form.
SELECT action, count(*) AS rows, lower(trim(action)) AS normalized FROM web_events GROUP BY action
