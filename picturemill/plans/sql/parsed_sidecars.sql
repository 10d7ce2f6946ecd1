-- Every .json file; doc is null unless its text is one complete JSON object.
SELECT left(file_name, length(file_name) - 5) AS image_id, modified_at,
       CASE WHEN try(json_type(json_text)) = 'OBJECT' THEN try(json(json_text)) END AS doc
FROM sidecar_files
WHERE ends_with(file_name, '.json')
