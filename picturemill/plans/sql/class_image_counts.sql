WITH RECURSIVE members(class_id, member, is_subclass) AS (
    SELECT entity, entity, true FROM class_closure WHERE is_subclass
    UNION
    SELECT class_id, subj, pred = 'P279' FROM members JOIN graph_triples ON obj = member
    WHERE pred = 'P31' OR pred = 'P279' AND is_subclass
)
SELECT class_id, count(DISTINCT member) AS n_members, count(DISTINCT obj) FILTER (pred = 'P18') AS n_images,
       count(DISTINCT obj) FILTER (pred = 'P495') AS n_countries
FROM members LEFT JOIN graph_triples ON subj = member
GROUP BY class_id
