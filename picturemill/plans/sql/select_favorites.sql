SELECT user_id, image_id, submitted_at AS picked_at, event_id FROM stream_favorites WHERE is_favorite
