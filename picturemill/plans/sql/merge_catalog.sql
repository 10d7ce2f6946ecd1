SELECT item, url, country,
       last(item_label ORDER BY received_at, response_id, position) FILTER (item_label IS NOT NULL) AS item_label,
       last(country_label ORDER BY received_at, response_id, position) FILTER (country_label IS NOT NULL) AS country_label,
       min(received_at) AS first_seen, max(received_at) AS last_seen, count(DISTINCT response_id) AS n_responses
FROM scan_catalog_responses
WHERE item IS NOT NULL AND url IS NOT NULL AND country IS NOT NULL
GROUP BY item, url, country
