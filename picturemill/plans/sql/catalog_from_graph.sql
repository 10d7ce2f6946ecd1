SELECT DISTINCT entity AS item, image.obj AS url, origin.obj AS country,
       coalesce(label, entity) AS item_label, coalesce(country_name, origin.obj) AS country_label
FROM class_closure
JOIN graph_triples image ON image.subj = entity AND image.pred = 'P18' AND image.obj IS NOT NULL
JOIN graph_triples origin ON origin.subj = entity AND origin.pred = 'P495' AND origin.obj IS NOT NULL
LEFT JOIN english_labels USING (entity)
LEFT JOIN country_labels c ON c.country = origin.obj AND c.lang = 'en'
