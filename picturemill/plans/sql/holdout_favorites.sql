SELECT user_id, image_id,
       count(*) OVER per_user > 1 AND row_number() OVER (per_user ORDER BY picked_at DESC, event_id DESC) = 1 AS held_out,
       greatest(count(*) OVER per_user - 1, 1) AS n_kept
FROM select_favorites
WINDOW per_user AS (PARTITION BY user_id)
