SELECT *, 'datas/' || image_id || '.json' AS sidecar_path,
       CASE WHEN is_safe THEN count(*) OVER (PARTITION BY image_id) END AS n_same_id
FROM url_names
WHERE url IN (SELECT url FROM scan_catalog_responses)
