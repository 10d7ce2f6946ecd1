SELECT entity, count(DISTINCT obj) FILTER (pred = 'P18') AS n_images,
       count(DISTINCT obj) FILTER (pred = 'P495') AS n_countries,
       count(obj) FILTER (pred = 'label' AND lang = 'en') > 0 AS has_label,
       n_images > 0 AND n_countries > 0 AS in_catalog
FROM class_closure LEFT JOIN graph_triples ON subj = entity
GROUP BY entity
HAVING NOT (has_label AND in_catalog)
