SELECT f.user_id, neighbor_id AS image_id, sum(cosine) AS score, count(*) AS n_sources
FROM select_favorites f JOIN co_favorite_neighbors USING (image_id)
ANTI JOIN select_favorites own ON own.user_id = f.user_id AND own.image_id = neighbor_id
GROUP BY f.user_id, neighbor_id
