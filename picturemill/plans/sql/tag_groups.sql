WITH RECURSIVE links AS (
    SELECT unnest([tag_a, tag_b]) AS source, unnest([tag_b, tag_a]) AS target
    FROM tag_cooccurrence
    WHERE 100 * n_both >= 15 * (n_a + n_b - n_both)
), connected(tag, other) AS (
    SELECT tag, tag FROM tag_sizes
    UNION
    SELECT tag, target FROM connected JOIN links ON other = source
)
SELECT tag, min(other) AS group_tag, count(*) AS group_size, n AS n_images
FROM connected JOIN tag_sizes USING (tag)
GROUP BY tag, n
