SELECT image_id,
       CASE WHEN s.image_id IS NULL THEN 'missing' WHEN doc IS NULL THEN 'corrupt' ELSE 'ok' END AS state,
       coalesce(f.n, 0) AS n_files,
       CASE json_type(doc, '$.tags') WHEN 'OBJECT' THEN 'map' WHEN 'ARRAY' THEN 'list' ELSE 'none' END AS tags_form,
       coalesce(t.n, 0)::INTEGER AS n_tags
FROM parsed_sidecars s
FULL JOIN (SELECT image_id, count(*) AS n FROM scan_image_files GROUP BY ALL) f USING (image_id)
LEFT JOIN (SELECT image_id, count(*) AS n FROM image_tag_frequency GROUP BY ALL) t USING (image_id)
