SELECT subj AS entity, min(obj) AS label
FROM graph_triples
WHERE pred = 'label' AND lang = 'en' AND obj IS NOT NULL
GROUP BY subj
