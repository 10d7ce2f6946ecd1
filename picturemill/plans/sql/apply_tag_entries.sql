SELECT image_id, tag, coalesce(stored.votes, 0) + coalesce(typed.votes, 0) AS votes, coalesce(typed.votes, 0) AS new_votes
FROM image_tag_frequency stored FULL JOIN stream_tag_counts typed USING (image_id, tag)
