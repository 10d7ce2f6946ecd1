WITH traits AS (
    SELECT image_id, facet || ':' || facet_value AS trait
    FROM record_facets SEMI JOIN image_tag_frequency USING (image_id)
    WHERE facet IN ('color', 'orientation', 'country') AND facet_value IS NOT NULL
), trait_sets AS (
    SELECT image_id, [trait] AS traits FROM traits
    UNION ALL
    SELECT image_id, [a.trait, b.trait] FROM traits a JOIN traits b USING (image_id) WHERE a.trait < b.trait
    UNION ALL
    SELECT image_id, [a.trait, b.trait, c.trait] FROM traits a JOIN traits b USING (image_id) JOIN traits c USING (image_id)
    WHERE a.trait < b.trait AND b.trait < c.trait
), rules AS (
    SELECT traits, n_traits, tag, count(*) AS n_both, (SELECT count(DISTINCT image_id) FROM image_tag_frequency) AS n_all
    FROM (SELECT *, count(*) OVER (PARTITION BY traits) AS n_traits FROM trait_sets)
    JOIN image_tag_frequency USING (image_id)
    GROUP BY traits, n_traits, tag
)
SELECT traits[1] AS trait_1, traits[2] AS trait_2, traits[3] AS trait_3, tag, n_traits, n_both,
       n_both / n_traits AS confidence, confidence / (n / n_all) AS lift
FROM rules JOIN tag_sizes USING (tag)
WHERE n_both >= 5 AND 500 * n_both >= n_all AND 2 * n_both >= n_traits
