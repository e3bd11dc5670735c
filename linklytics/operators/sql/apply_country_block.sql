-- Whether the visitor's country is refused; unknown countries are refused on listed links.
-- uses: resolved_requests
SELECT request_id, link_code, country_code, has_block_list, blocked FROM final WHERE found
