SELECT image_id, modified_at, doc,
       doc ->> '$.metadata.originCountry' AS origin_country,
       doc ->> '$.metadata.orientation' AS orientation,
       doc ->> '$.exif."Image Model"' AS camera_model
FROM parsed_sidecars
WHERE doc IS NOT NULL
