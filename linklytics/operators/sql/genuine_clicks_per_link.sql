-- Logged clicks of each link by machines, repeats within a minute, and genuine ones.
-- uses: resolved_requests
, clicks AS (
  SELECT f.link_code, f.client_ip, f.requested_at, f.request_id, r.user_agent,
         coalesce(regexp_matches(lower(r.user_agent), 'bot|crawl|spider|preview|curl/'), false) AS is_machine
  FROM final f JOIN req r USING (request_id) WHERE log_click),
classed AS (
  SELECT link_code, is_machine, NOT is_machine AND client_ip IS NOT NULL AND coalesce(requested_at - lag(requested_at) OVER (
    PARTITION BY link_code, client_ip, user_agent, is_machine ORDER BY requested_at, request_id) <= INTERVAL 60 SECOND, false) AS is_repeat
  FROM clicks)
SELECT link_code AS link_id, count(*) AS clicks, count(*) FILTER (is_machine) AS machine, count(*) FILTER (is_repeat) AS repeats,
       count(*) FILTER (NOT is_machine AND NOT is_repeat) AS genuine
FROM classed GROUP BY ALL
