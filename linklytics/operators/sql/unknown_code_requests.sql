-- Requested codes that match no link.
-- uses: resolved_requests
SELECT link_code, count(*)::BIGINT AS requests, count(DISTINCT client_ip)::BIGINT AS clients, min(requested_at) AS first_at, max(requested_at) AS last_at FROM final WHERE outcome = 'not_found' GROUP BY ALL
