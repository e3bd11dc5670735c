-- Requests that reached an expired link per code and UTC day, fallback served or not.
-- uses: resolved_requests
SELECT link_code, CAST(requested_at AT TIME ZONE 'UTC' AS DATE) AS request_date,
  count(*) FILTER (WHERE outcome = 'fallback')::BIGINT AS fallback_served,
  count(*) FILTER (WHERE outcome = 'expired')::BIGINT AS not_served, count(*)::BIGINT AS requests
FROM final WHERE outcome IN ('expired', 'fallback') GROUP BY ALL
