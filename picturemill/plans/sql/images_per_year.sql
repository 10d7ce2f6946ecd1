SELECT *, CASE WHEN taken_year IS NOT NULL THEN sum(n) OVER (ORDER BY taken_year NULLS LAST) END::BIGINT AS running_n
FROM (
    SELECT year(taken_at)::INTEGER AS taken_year, count(*) AS n, count(DISTINCT camera_model) AS n_cameras
    FROM image_attributes GROUP BY ALL
)
