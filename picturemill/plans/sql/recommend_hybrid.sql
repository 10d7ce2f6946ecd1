WITH candidates AS (
    SELECT user_id, image_id, coalesce(score, 0) AS collaborative
    FROM collaborative_scores FULL JOIN recommend_popular USING (user_id, image_id)
), scored AS (
    SELECT user_id, image_id, collaborative,
           coalesce(sum(n) FILTER (facet IN ('orientation', 'size', 'color', 'tag')), 0)::BIGINT AS content
    FROM candidates LEFT JOIN record_facets USING (image_id) LEFT JOIN user_facets USING (user_id, facet, facet_value)
    GROUP BY ALL
), blended AS (
    SELECT *, (coalesce(collaborative / nullif(max(collaborative) OVER (PARTITION BY user_id), 0), 0)
               + coalesce(content / nullif(max(content) OVER (PARTITION BY user_id), 0), 0)) / 2 AS score
    FROM scored JOIN fan_counts USING (image_id)
)
SELECT user_id,
       (row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, n_fans DESC, image_id))::INTEGER AS rank,
       image_id, collaborative, content, score
FROM blended
QUALIFY rank <= 10
