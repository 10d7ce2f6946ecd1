SELECT camera_model, count(*) AS n FROM records WHERE camera_model != '' GROUP BY ALL
