-- Daily events and distinct users per client address, with the address kind.
WITH e AS (SELECT "user".ip AS ip, CAST(CASE WHEN regexp_full_match("timestamp", '\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2}') THEN try_strptime("timestamp", '%d/%m/%Y %H:%M:%S') END AS DATE) AS event_date, "user".id AS user_id FROM web_events WHERE "user".ip IS NOT NULL),
g AS (SELECT ip, event_date, count(*) AS events, count(DISTINCT user_id) AS users FROM e GROUP BY ALL)
SELECT *, CASE
  WHEN regexp_full_match(ip, '(\d{1,3})\.(\d{1,3})\.(\d{1,3})\.(\d{1,3})')
       AND list_bool_and(list_transform(string_split(ip, '.'), lambda x: CAST(x AS INT) <= 255)) THEN 'ipv4'
  WHEN regexp_full_match(ip, '[0-9A-Fa-f:]*:[0-9A-Fa-f:]*') AND length(ip) <= 39 THEN 'ipv6'
  ELSE 'invalid' END AS ip_kind
FROM g
