SELECT entry_id, entered_at, user_id, tag,
       CASE WHEN contains(ltrim(name, '.'), '.') THEN regexp_replace(name, '\.[^.]*$', '') ELSE name END AS image_id
FROM (SELECT DISTINCT *, string_split(image_file, '/')[-1] AS name FROM tag_entries)
