SELECT 'files' AS counter, CASE WHEN doc IS NULL THEN 'corrupt' ELSE 'ok' END AS subject, count(*) AS n
FROM parsed_sidecars GROUP BY ALL
UNION ALL SELECT 'orientations', orientation, n FROM orientation_counts
UNION ALL SELECT 'cameras', camera_model, n FROM camera_model_counts
