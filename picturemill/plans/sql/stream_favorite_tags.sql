SELECT * FROM favorite_tag_counts
