SELECT (row_number() OVER (ORDER BY md5('42:' || file_name), file_name))::INTEGER AS position, file_name, image_id
FROM scan_image_files
WHERE taggable
QUALIFY position <= 5
