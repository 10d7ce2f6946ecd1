SELECT user_id, count(*) AS n_images, avg(c.brightness) AS brightness, avg(c.saturation) AS saturation,
       avg(c.contrast) AS contrast, avg(c.warm_share) AS warm_share,
       avg(c.brightness) / (SELECT nullif(avg(brightness), 0) FROM color_characteristics) AS brightness_lift,
       avg(c.saturation) / (SELECT nullif(avg(saturation), 0) FROM color_characteristics) AS saturation_lift,
       avg(c.contrast) / (SELECT nullif(avg(contrast), 0) FROM color_characteristics) AS contrast_lift,
       avg(c.warm_share) / (SELECT nullif(avg(warm_share), 0) FROM color_characteristics) AS warm_lift
FROM select_favorites JOIN color_characteristics c USING (image_id)
GROUP BY user_id
