SELECT image_id, entry.key AS exif_key, entry.value ->> '$' AS exif_value
FROM records, json_each(doc, '$.exif') AS entry
WHERE json_type(doc, '$.exif') = 'OBJECT' AND entry.type != 'NULL'
