SELECT image_id, 'orientation' AS facet, orientation AS facet_value FROM records
UNION ALL SELECT image_id, 'country', origin_country FROM records
UNION ALL SELECT image_id, 'size', size_class FROM image_attributes
UNION ALL SELECT image_id, 'camera', camera_model FROM image_attributes
UNION ALL SELECT image_id, 'year', year(taken_at)::VARCHAR FROM image_attributes
UNION ALL SELECT image_id, 'color', color_name FROM color_name_tags
UNION ALL SELECT image_id, 'tag', tag FROM image_tag_frequency
