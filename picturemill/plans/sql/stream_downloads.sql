SELECT url, min(received_at) AS first_seen, outcome, n_bytes, sha256
FROM scan_catalog_responses JOIN fetch_images USING (url)
GROUP BY ALL
