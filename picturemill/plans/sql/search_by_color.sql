SELECT color_name, (row_number() OVER (PARTITION BY color_name ORDER BY distance, image_id))::INTEGER AS rank,
       image_id, hex, distance
FROM (
    SELECT * FROM color_distances
    QUALIFY row_number() OVER (PARTITION BY color_name, image_id ORDER BY distance, hex) = 1
)
QUALIFY rank <= 20
