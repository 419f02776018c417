-- Rows of each landing file, and how many of them accounts 1000003 and 1000007 account for.
WITH e AS (SELECT source_file, "user".session_id AS visit,
                  CASE WHEN trim("user".id, ' ') NOT IN ('', 'anonymous') THEN trim("user".id, ' ') END AS account FROM web_events),
v AS (SELECT visit FROM e WHERE visit IS NOT NULL AND account IS NOT NULL GROUP BY visit HAVING bool_and(account IN ('1000003', '1000007')))
SELECT source_file, count(*) AS rows_before,
       count(*) FILTER (WHERE coalesce(account IN ('1000003', '1000007'), visit IN (SELECT visit FROM v))) AS rows_erased
FROM e GROUP BY source_file
