SELECT image_id, position, lower(color) AS hex,
       try_cast('0x' || color[2:3] AS INTEGER) AS r,
       try_cast('0x' || color[4:5] AS INTEGER) AS g,
       try_cast('0x' || color[6:7] AS INTEGER) AS b,
       r / 255 AS r_unit, g / 255 AS g_unit, b / 255 AS b_unit
FROM stored_colors
WHERE regexp_full_match(color, '#[0-9a-fA-F]{6}')
