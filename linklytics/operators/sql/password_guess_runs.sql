-- Failed password attempts of one client on one link that end in a success.
-- uses: resolved_requests
, attempts AS (SELECT * FROM final WHERE found AND gate IN ('rejected', 'passed') AND outcome <> 'blocked' AND client_ip IS NOT NULL),
runs AS (
  SELECT *, coalesce(count(*) FILTER (gate = 'passed') OVER (
    PARTITION BY link_code, client_ip ORDER BY requested_at, request_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS run FROM attempts)
SELECT max(request_id) FILTER (gate = 'passed') AS request_id, link_code, client_ip, count(*) FILTER (gate = 'rejected') AS failures,
       min(requested_at) FILTER (gate = 'rejected') AS first_at, max(requested_at) FILTER (gate = 'passed') AS passed_at
FROM runs GROUP BY link_code, client_ip, run
HAVING count(*) FILTER (gate = 'passed') > 0 AND count(*) FILTER (gate = 'rejected') > 0
