-- Requests per code and outcome.
-- uses: resolved_requests
SELECT link_code, outcome, count(*)::BIGINT AS requests FROM final GROUP BY ALL
