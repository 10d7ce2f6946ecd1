SELECT * FROM (
    SELECT image_id, 'file' AS section, 'name' AS entry_key, image_id || '.json' AS entry_value FROM records
    UNION ALL SELECT image_id, 'exif', exif_key, exif_value FROM record_exif
    UNION ALL SELECT image_id, 'metadata', 'originCountry', origin_country FROM records
    UNION ALL SELECT image_id, 'metadata', 'orientation', orientation FROM records
    UNION ALL SELECT image_id, 'tags', tag, votes::VARCHAR FROM image_tag_frequency
    UNION ALL
    SELECT image_id, 'colors', (row_number() OVER (PARTITION BY image_id ORDER BY position) - 1)::VARCHAR, color
    FROM stored_colors
)
WHERE entry_value IS NOT NULL AND strlen(image_id) <= 245 AND NOT regexp_matches(image_id, '[/\\\x00]')
