SELECT image_id, count(*)::INTEGER AS n_colors, avg(high / 255) AS brightness,
       avg(CASE WHEN high = 0 THEN 0 ELSE (high - low) / high END) AS saturation,
       max(high / 255) - min(high / 255) AS contrast, avg((r > b)::INTEGER) AS warm_share
FROM (SELECT *, greatest(r, g, b) AS high, least(r, g, b) AS low FROM all_dominant_colors)
GROUP BY image_id
