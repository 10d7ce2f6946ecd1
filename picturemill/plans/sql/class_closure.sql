WITH RECURSIVE reached(entity, is_subclass, hops) USING KEY (entity, is_subclass) AS (
    SELECT 'Q477248', true, 0
    UNION ALL
    SELECT DISTINCT subj, pred = 'P279', r.hops + 1
    FROM reached r JOIN graph_triples ON obj = r.entity
    LEFT JOIN recurring.reached seen ON seen.entity = subj AND seen.is_subclass = (pred = 'P279')
    WHERE seen.entity IS NULL AND (pred = 'P31' OR pred = 'P279' AND r.is_subclass)
)
SELECT entity, min(hops) AS hops, bool_or(is_subclass) AS is_subclass FROM reached GROUP BY entity
