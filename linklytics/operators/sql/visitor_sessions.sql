-- Visits: served requests of one address with pauses of at most 30 minutes.
-- uses: resolved_requests
, clicks AS (SELECT * FROM final WHERE outcome IN ('redirected', 'fallback') AND client_ip IS NOT NULL),
pauses AS (
  SELECT *, coalesce(requested_at - lag(requested_at) OVER visitor > INTERVAL 30 MINUTE, true) AS opens
  FROM clicks WINDOW visitor AS (PARTITION BY client_ip ORDER BY requested_at, request_id)),
numbered AS (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY client_ip ORDER BY requested_at, request_id) AS visit FROM pauses)
SELECT client_ip, min(requested_at) AS started_at, max(requested_at) AS ended_at, count(*) AS clicks,
       count(DISTINCT link_code) AS links, arg_min(link_code, (requested_at, request_id)) AS first_link
FROM numbered GROUP BY client_ip, visit
