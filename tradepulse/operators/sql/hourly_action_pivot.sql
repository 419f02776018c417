-- Hourly event counts per main action, with the rest as other.
WITH e AS (SELECT action, CASE WHEN regexp_full_match("timestamp", '\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2}') THEN try_strptime("timestamp", '%d/%m/%Y %H:%M:%S') END AS et FROM web_events)
SELECT strftime(et, '%Y%m%d%H') AS time_bucket,
       count(*) FILTER (WHERE action = 'page_view') AS page_view,
       count(*) FILTER (WHERE action = 'button_click') AS button_click,
       count(*) FILTER (WHERE action = 'claim') AS claim,
       count(*) FILTER (WHERE action = 'quote_request') AS quote_request,
       count(*) FILTER (WHERE action IS NULL OR action NOT IN ('page_view', 'button_click', 'claim', 'quote_request')) AS other
FROM e GROUP BY 1
