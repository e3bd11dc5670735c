-- Block and device flags of accepted creation requests.
-- uses: parsed_submissions
SELECT request_id, coalesce(len(country_block) > 0, false) AS has_country_block,
  coalesce(mobile_url, '') <> '' OR coalesce(desktop_url, '') <> '' AS has_device_redirect
FROM parsed WHERE error IS NULL
