SELECT image_id, origin_country, orientation, camera_model,
       (SELECT count(*) FROM record_exif e WHERE e.image_id = records.image_id)::INTEGER AS n_exif,
       (SELECT coalesce(string_agg(hex, ',' ORDER BY position), '')
        FROM all_dominant_colors c WHERE c.image_id = records.image_id) AS colors,
       (SELECT count(*) FROM image_tag_frequency t WHERE t.image_id = records.image_id)::INTEGER AS n_tags,
       (SELECT coalesce(sum(votes), 0) FROM image_tag_frequency t WHERE t.image_id = records.image_id)::BIGINT AS n_votes
FROM records
