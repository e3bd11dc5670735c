-- Whether the link had expired at request time, and its fallback.
-- uses: resolved_requests
SELECT request_id, link_code, expired, CASE WHEN expired THEN fallback_url END AS fallback_url FROM final WHERE found
