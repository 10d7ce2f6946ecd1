WITH tried AS (
    SELECT url, file_name, image_id, is_safe, place, country_label, modified_at IS NOT NULL AS present,
           is_safe AND (present OR outcome = 'ok') AS got
    FROM url_file_names JOIN fetch_images USING (url) JOIN last_bindings USING (url)
    LEFT JOIN image_files USING (file_name)
), settled AS (
    SELECT *, CASE WHEN NOT is_safe THEN 'unsafe_name' WHEN present THEN 'present' WHEN NOT got THEN 'failed'
                   WHEN place < max(place) OVER (PARTITION BY file_name, got) THEN 'overwritten'
                   ELSE 'saved' END AS outcome,
           first_value(country_label) OVER (PARTITION BY image_id, got ORDER BY place DESC) AS country,
           image_id || '.json' IN (SELECT file_name FROM sidecar_files) AS has_sidecar
    FROM tried
)
SELECT url, file_name, image_id, outcome,
       CASE WHEN outcome IN ('present', 'saved') THEN if(has_sidecar, 'kept', 'created') END AS sidecar,
       CASE WHEN sidecar = 'created' THEN country END AS origin_country
FROM settled
