WITH offered AS (
    SELECT user_id, unnest((SELECT list(fan_counts) FROM fan_counts), recursive := true)
    FROM (SELECT DISTINCT user_id FROM checkbox_events)
)
SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY n_fans DESC, image_id))::INTEGER AS rank,
       image_id, n_fans
FROM offered ANTI JOIN select_favorites USING (user_id, image_id)
QUALIFY rank <= 10
