SELECT camera_model, count(*) AS n, min(taken_at) AS first_taken, max(taken_at) AS last_taken,
       median(iso::DOUBLE) AS median_iso, median(exposure_s) AS median_exposure_s,
       median(f_number) AS median_f_number, median(focal_mm) AS median_focal_mm
FROM image_attributes
WHERE camera_model IS NOT NULL
GROUP BY camera_model
