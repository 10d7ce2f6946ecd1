SELECT image_id, tag, count(*) AS votes, max(entered_at) AS last_entered_at
FROM distinct_entries
WHERE tag IS NOT NULL
GROUP BY ALL
