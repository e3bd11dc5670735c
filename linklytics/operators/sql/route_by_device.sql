-- Destination picked by the visitor's device.
-- uses: resolved_requests
SELECT request_id, link_code, target_kind, route_url AS target_url FROM final WHERE found
