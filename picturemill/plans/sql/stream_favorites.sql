SELECT user_id, image_id, ticked AS is_favorite, submitted_at, event_id
FROM checkbox_events
QUALIFY row_number() OVER (PARTITION BY user_id, image_id ORDER BY submitted_at DESC, event_id DESC) = 1
