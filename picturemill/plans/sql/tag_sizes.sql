SELECT tag, count(*) AS n FROM image_tag_frequency GROUP BY tag
