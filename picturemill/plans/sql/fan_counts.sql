SELECT image_id, count(*) AS n_fans FROM select_favorites GROUP BY image_id
