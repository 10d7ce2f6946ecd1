SELECT event_id, entry_id, user_id, image_id, tag, submitted_at, entered_at
FROM checkbox_events JOIN distinct_entries USING (user_id, image_id)
WHERE ticked AND tag IS NOT NULL AND entered_at BETWEEN submitted_at AND submitted_at + INTERVAL 30 MINUTE
