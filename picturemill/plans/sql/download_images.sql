WITH tried AS (
    SELECT url, file_name, image_id, n_bytes, sha256, is_safe, is_safe AND outcome = 'ok' AS got, place, country_label
    FROM url_file_names JOIN fetch_images USING (url) JOIN last_bindings USING (url)
), settled AS (
    SELECT *, CASE WHEN NOT is_safe THEN 'unsafe_name' WHEN NOT got THEN 'failed'
                   WHEN place < max(place) OVER (PARTITION BY file_name, got) THEN 'overwritten'
                   ELSE 'saved' END AS outcome,
           first_value(country_label) OVER (PARTITION BY image_id, got ORDER BY place DESC) AS country
    FROM tried
)
SELECT url, file_name, image_id, outcome, if(outcome = 'saved', n_bytes, NULL) AS n_bytes,
       if(outcome = 'saved', sha256, NULL) AS sha256, if(outcome = 'saved', country, NULL) AS origin_country
FROM settled
