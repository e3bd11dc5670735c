-- The country lookup that counts for each click: the latest that found one, ties to the smallest name.
SELECT DISTINCT ON (click_id) click_id, looked_up_at, country
FROM country_patches WHERE country IS NOT NULL ORDER BY click_id, looked_up_at DESC, country
