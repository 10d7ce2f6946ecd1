SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, image_id))::INTEGER AS rank,
       image_id, score, n_sources
FROM collaborative_scores
QUALIFY rank <= 10
