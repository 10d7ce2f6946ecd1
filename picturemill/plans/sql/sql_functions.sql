WITH means AS (
    SELECT image_id, printf('#%02x%02x%02x', (sum(r) // count(*))::INTEGER, (sum(g) // count(*))::INTEGER,
                            (sum(b) // count(*))::INTEGER) AS mean_hex
    FROM all_dominant_colors GROUP BY image_id
)
SELECT url, file_name, image_id, a.image_id IS NOT NULL AS has_record,
       CASE WHEN width > height THEN 'landscape' WHEN width < height THEN 'portrait' WHEN width = height THEN 'square'
       END AS exif_orientation,
       mean_hex
FROM url_names LEFT JOIN image_attributes a USING (image_id) LEFT JOIN means USING (image_id)
WHERE url IN (SELECT obj FROM graph_triples WHERE pred = 'P18')
