WITH RECURSIVE shown AS (
    SELECT DISTINCT subj AS item, image_id
    FROM graph_triples JOIN url_names ON url = obj JOIN records USING (image_id)
    WHERE pred = 'P18'
), above(item, entity, in_classes, hops) USING KEY (item, entity, in_classes) AS (
    SELECT DISTINCT item, item, false, 0 FROM shown
    UNION ALL
    SELECT DISTINCT a.item, obj, pred = 'P279', a.hops + 1
    FROM above a JOIN graph_triples ON subj = a.entity AND obj IS NOT NULL
    LEFT JOIN recurring.above seen ON seen.item = a.item AND seen.entity = obj AND seen.in_classes = (pred = 'P279')
    WHERE seen.item IS NULL AND (pred = 'P279' OR pred = 'P31' AND NOT a.in_classes)
)
SELECT image_id, entity AS category, label AS tag, min(hops) AS hops
FROM shown JOIN above USING (item) JOIN english_labels USING (entity)
WHERE entity != item
GROUP BY ALL
