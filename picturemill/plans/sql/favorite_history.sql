WITH numbered AS (
    SELECT *, count(*) FILTER (NOT ticked) OVER in_order AS unticks, lead(submitted_at) OVER in_order AS next_at
    FROM checkbox_events
    WINDOW in_order AS (PARTITION BY user_id, image_id ORDER BY submitted_at, event_id)
)
SELECT user_id, image_id, (row_number() OVER (PARTITION BY user_id, image_id ORDER BY unticks))::INTEGER AS spell,
       min(submitted_at) AS valid_from, last(next_at ORDER BY submitted_at, event_id) AS valid_to, count(*) AS n_ticks
FROM numbered
WHERE ticked
GROUP BY user_id, image_id, unticks
