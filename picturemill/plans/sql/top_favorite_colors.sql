SELECT DISTINCT user_id, hex, n, rank, r_unit, g_unit, b_unit
FROM favorites_report JOIN all_dominant_colors ON item = hex
WHERE report = 'colors'
