SELECT event_id, submitted_at, user_id, coalesce(selected, false) AS ticked,
       CASE WHEN contains(ltrim(name, '.'), '.') THEN regexp_replace(name, '\.[^.]*$', '') ELSE name END AS image_id
FROM (SELECT DISTINCT *, string_split(image_path, '/')[-1] AS name FROM selections WHERE user_id IS NOT NULL)
