SELECT * REPLACE (coalesce(n_bytes, 0) AS n_bytes, coalesce(sha256, sha256('')) AS sha256,
                  count(*) OVER (PARTITION BY image_id) AS n_same_id)
FROM scan_image_files
WHERE file_name NOT IN ('', '.', '..') AND NOT regexp_matches(file_name, '[/\x00]') AND strlen(file_name) <= 255
