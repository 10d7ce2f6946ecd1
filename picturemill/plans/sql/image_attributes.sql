WITH typed AS (
    SELECT image_id, exif_key,
           CASE WHEN regexp_full_match(exif_value, '\d{4}:\d\d:\d\d \d\d:\d\d:\d\d') AND exif_value[:4] != '0000'
                     AND exif_value[12:13] < '24' AND exif_value[18:19] < '60'
                THEN try_strptime(exif_value, '%Y:%m:%d %H:%M:%S') END AS moment,
           CASE WHEN regexp_full_match(exif_value, '\d{1,9}') THEN nullif(try_cast(exif_value AS INTEGER), 0) END AS whole,
           CASE WHEN regexp_full_match(exif_value, '\d{1,9}/\d{1,9}')
                THEN nullif(try_cast(split_part(exif_value, '/', 1) AS INTEGER), 0)
                     / nullif(try_cast(split_part(exif_value, '/', 2) AS INTEGER), 0)
                ELSE whole END AS ratio
    FROM record_exif
)
SELECT image_id,
       coalesce(max(moment) FILTER (exif_key = 'EXIF DateTimeOriginal'),
                max(moment) FILTER (exif_key = 'Image DateTime')) AS taken_at,
       nullif(max(records.camera_model), '') AS camera_model,
       max(whole) FILTER (exif_key = 'EXIF ExifImageWidth') AS width,
       max(whole) FILTER (exif_key = 'EXIF ExifImageLength') AS height,
       CASE WHEN width <= 320 AND height <= 320 THEN 'thumbnail' WHEN width <= 1920 AND height <= 1920 THEN 'medium'
            WHEN width > 0 AND height > 0 THEN 'large' END AS size_class,
       max(whole) FILTER (exif_key = 'EXIF ISOSpeedRatings') AS iso,
       max(ratio) FILTER (exif_key = 'EXIF ExposureTime') AS exposure_s,
       max(ratio) FILTER (exif_key = 'EXIF FNumber') AS f_number,
       max(ratio) FILTER (exif_key = 'EXIF FocalLength') AS focal_mm
FROM records LEFT JOIN typed USING (image_id)
GROUP BY image_id
