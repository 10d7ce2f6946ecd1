SELECT user_id, image_id, r.image_id IS NOT NULL AS has_record, orientation, origin_country, colors, n_tags
FROM select_favorites LEFT JOIN scan_sidecars r USING (image_id)
