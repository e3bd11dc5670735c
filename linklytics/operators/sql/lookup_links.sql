-- Link settings of each requested code; explicit expirations override.
-- uses: resolved_requests
SELECT request_id, link_code, found, username, CASE WHEN found THEN url END AS url,
  CASE WHEN found THEN http_status END AS http_status, expires_at, fallback_url FROM final
