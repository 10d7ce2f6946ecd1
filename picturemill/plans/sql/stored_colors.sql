SELECT image_id, try_cast(entry.key AS INTEGER) AS position, entry.value ->> '$' AS color
FROM records, json_each(doc, '$.metadata.dominant_colors') AS entry
WHERE json_type(doc, '$.metadata.dominant_colors') = 'ARRAY' AND entry.type != 'NULL'
