SELECT user_id, n_favorites, orientations[1] AS orientation, sizes[1] AS size_class,
       colors[1] AS color_1, colors[2] AS color_2, colors[3] AS color_3,
       tags[1] AS tag_1, tags[2] AS tag_2, tags[3] AS tag_3
FROM (
    SELECT user_id, total AS n_favorites,
           list(facet_value ORDER BY facet_value IS NULL, n DESC, facet_value) FILTER (facet = 'orientation') AS orientations,
           list(facet_value ORDER BY facet_value IS NULL, n DESC, facet_value) FILTER (facet = 'size') AS sizes,
           list(facet_value ORDER BY n DESC, facet_value) FILTER (facet = 'color') AS colors,
           list(facet_value ORDER BY n DESC, facet_value) FILTER (facet = 'tag') AS tags
    FROM user_facets
    GROUP BY user_id, total
)
