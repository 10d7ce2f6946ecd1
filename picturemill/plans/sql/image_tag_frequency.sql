SELECT DISTINCT image_id,
       CASE json_type(doc, '$.tags') WHEN 'OBJECT' THEN entry.key ELSE entry.value ->> '$' END AS tag,
       CASE json_type(doc, '$.tags') WHEN 'OBJECT' THEN try_cast(entry.value AS BIGINT) ELSE 0 END AS votes
FROM records, json_each(doc, '$.tags') AS entry
WHERE json_type(doc, '$.tags') IN ('OBJECT', 'ARRAY') AND entry.type != 'NULL'
