WITH pairs AS (
    SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS n_both
    FROM image_tag_frequency a JOIN image_tag_frequency b ON a.image_id = b.image_id AND a.tag < b.tag
    GROUP BY ALL
)
SELECT tag_a, tag_b, n_both, a.n AS n_a, b.n AS n_b, n_both / (n_a + n_b - n_both) AS jaccard,
       n_both * (SELECT count(DISTINCT image_id) FROM image_tag_frequency) / (n_a * n_b) AS lift
FROM pairs JOIN tag_sizes a ON a.tag = tag_a JOIN tag_sizes b ON b.tag = tag_b
WHERE n_both >= 3
