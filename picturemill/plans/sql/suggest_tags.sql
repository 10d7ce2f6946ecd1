WITH rules AS (
    SELECT tag_a AS because_of, tag_b AS tag, n_both / n_a AS score FROM tag_cooccurrence
    UNION ALL SELECT tag_b, tag_a, n_both / n_b FROM tag_cooccurrence
), candidates AS (
    SELECT own.image_id, rules.*
    FROM image_tag_frequency own JOIN rules ON own.tag = because_of
    ANTI JOIN image_tag_frequency carried ON carried.image_id = own.image_id AND carried.tag = rules.tag
    QUALIFY row_number() OVER (PARTITION BY own.image_id, rules.tag ORDER BY score DESC, because_of) = 1
)
SELECT image_id, (row_number() OVER (PARTITION BY image_id ORDER BY score DESC, tag))::INTEGER AS rank,
       tag, score, because_of
FROM candidates
QUALIFY rank <= 3
