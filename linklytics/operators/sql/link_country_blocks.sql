-- Distinct non-empty block codes of accepted creation requests.
-- uses: parsed_submissions
SELECT DISTINCT request_id, code AS country_code FROM (SELECT request_id, unnest(country_block) AS code FROM parsed WHERE error IS NULL)
WHERE code IS NOT NULL AND code <> ''
