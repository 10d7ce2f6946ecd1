SELECT image_id, count(DISTINCT user_id) AS n_taggers, count(DISTINCT tag) AS n_tags,
       first(tag ORDER BY n DESC, tag) AS top_tag, max(n) AS n_supporters, n_supporters / n_taggers AS agreement
FROM (
    SELECT *, count(DISTINCT user_id) OVER (PARTITION BY image_id, tag) AS n
    FROM distinct_entries
    WHERE tag IS NOT NULL AND user_id IS NOT NULL
)
GROUP BY image_id
