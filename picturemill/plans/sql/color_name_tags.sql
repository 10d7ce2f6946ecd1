SELECT image_id, color_name, count(*)::INTEGER AS n_colors, min(distance) AS min_distance
FROM (
    SELECT * FROM color_distances
    QUALIFY row_number() OVER (PARTITION BY image_id, position ORDER BY distance, color_name) = 1
)
GROUP BY ALL
