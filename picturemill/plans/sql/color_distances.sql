-- Squared distance from every palette colour to every named colour.
SELECT image_id, position, hex, named.color_name,
       ((r - named.r) ** 2 + (g - named.g) ** 2 + (b - named.b) ** 2)::BIGINT AS distance
FROM (SELECT *, unnest((SELECT list(color_names) FROM color_names)) AS named FROM all_dominant_colors)
