SELECT * FROM (
    SELECT file_name, image_id, r.image_id IS NULL AS needs_record,
           needs_record OR f.modified_at > r.modified_at OR r.orientation IS NULL AS needs_exif,
           needs_record OR f.modified_at > r.modified_at OR colors = '' AS needs_colors,
           needs_record OR n_tags = 0 AS needs_tags
    FROM image_files f
    JOIN scan_image_files USING (file_name)
    LEFT JOIN records r USING (image_id)
    LEFT JOIN scan_sidecars USING (image_id)
)
WHERE needs_exif OR needs_colors OR needs_tags
