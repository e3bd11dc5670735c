-- Failed password attempts per link and client address.
-- uses: resolved_requests
SELECT link_code, client_ip, count(*)::BIGINT AS failures, min(requested_at) AS first_at, max(requested_at) AS last_at FROM final WHERE outcome = 'password_rejected' GROUP BY ALL
