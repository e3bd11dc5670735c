-- The six campaign fields of accepted creation requests.
-- uses: parsed_submissions
SELECT request_id, campaign.name AS name, campaign.medium AS medium, campaign.source AS source,
  campaign.term AS term, campaign.content AS content, campaign.id AS campaign_id
FROM parsed WHERE error IS NULL
