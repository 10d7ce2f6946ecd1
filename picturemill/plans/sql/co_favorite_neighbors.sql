WITH fans AS (
    SELECT * FROM select_favorites JOIN fan_counts USING (image_id)
), pairs AS (
    SELECT a.image_id, b.image_id AS neighbor_id, count(*) AS n_common, n_common / sqrt(a.n_fans * b.n_fans) AS cosine
    FROM fans a JOIN fans b ON a.user_id = b.user_id AND a.image_id != b.image_id
    GROUP BY a.image_id, b.image_id, a.n_fans, b.n_fans
)
SELECT image_id, (row_number() OVER (PARTITION BY image_id ORDER BY round(cosine, 9) DESC, neighbor_id))::INTEGER AS rank,
       neighbor_id, n_common, cosine
FROM pairs
WHERE n_common >= 2
QUALIFY rank <= 10
