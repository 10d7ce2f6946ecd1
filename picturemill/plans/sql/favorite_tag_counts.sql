SELECT user_id, tag, count(*) AS n FROM select_favorites JOIN image_tag_frequency USING (image_id) GROUP BY ALL
