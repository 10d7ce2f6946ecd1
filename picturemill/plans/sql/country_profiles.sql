WITH audience AS (
    SELECT origin_country, count(DISTINCT image_id) AS n_images, count(user_id) AS n_favorites,
           count(DISTINCT user_id) AS n_fans
    FROM records LEFT JOIN select_favorites USING (image_id)
    GROUP BY ALL
), counts AS (
    SELECT origin_country AS country, facet, facet_value, count(*) AS n
    FROM records JOIN record_facets USING (image_id)
    WHERE facet_value IS NOT NULL
    GROUP BY ALL
)
SELECT origin_country, n_images, n_favorites, n_fans,
       first(facet_value ORDER BY n DESC, facet_value) FILTER (facet = 'orientation') AS top_orientation,
       first(facet_value ORDER BY n DESC, facet_value) FILTER (facet = 'color') AS top_color,
       first(facet_value ORDER BY n DESC, facet_value) FILTER (facet = 'tag') AS top_tag
FROM audience LEFT JOIN counts ON origin_country IS NOT DISTINCT FROM country
GROUP BY ALL
