-- Refused requests per link and visitor country.
-- uses: resolved_requests
SELECT link_code, country_code, any_value(country_name) AS country_name, count(*)::BIGINT AS requests FROM final WHERE outcome = 'blocked' GROUP BY link_code, country_code
