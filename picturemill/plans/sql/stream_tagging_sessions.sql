WITH marked AS (
    SELECT *, entered_at > lag(entered_at) OVER (PARTITION BY user_id ORDER BY entered_at) + INTERVAL 30 MINUTE AS opens
    FROM distinct_entries
    WHERE user_id IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY entered_at) AS session FROM marked
)
SELECT user_id, min(entered_at) AS session_start, max(entered_at) AS session_end, count(*) AS n_entries,
       count(tag) AS n_votes, count(DISTINCT image_id) AS n_images
FROM numbered
GROUP BY user_id, session
