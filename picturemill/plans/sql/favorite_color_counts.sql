SELECT user_id, hex, count(*) AS n FROM select_favorites JOIN all_dominant_colors USING (image_id) GROUP BY ALL
