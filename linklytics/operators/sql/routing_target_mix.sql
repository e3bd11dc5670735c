-- Destination kinds served per link.
-- uses: resolved_requests
SELECT link_code, target_kind, count(*)::BIGINT AS requests FROM final WHERE outcome = 'redirected' GROUP BY ALL
