-- One outcome, target and status per coded request.
-- uses: resolved_requests
SELECT request_id, requested_at, link_code, outcome, target_url, final_status AS http_status, log_click, country_code FROM final
