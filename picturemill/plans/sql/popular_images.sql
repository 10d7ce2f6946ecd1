WITH audience AS (
    SELECT image_id, count(*) FILTER (is_favorite) AS n_fans, count(*) AS n_viewers FROM stream_favorites GROUP BY ALL
)
SELECT origin_country, (row_number() OVER (PARTITION BY origin_country ORDER BY n_fans DESC, image_id))::INTEGER AS rank,
       image_id, n_fans, n_viewers, n_fans / n_viewers AS pick_rate
FROM audience JOIN records USING (image_id)
WHERE n_fans > 0
QUALIFY rank <= 10
