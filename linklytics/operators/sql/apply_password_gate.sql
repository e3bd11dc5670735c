-- Password state of each request to a known link.
-- uses: resolved_requests
SELECT request_id, link_code, gate FROM final WHERE found
