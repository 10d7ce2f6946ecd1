SELECT exif_key, sum(n)::BIGINT AS n_records, sum(n) / (SELECT count(*) FROM records) AS share,
       coalesce(sum(n) FILTER (exif_value = ''), 0)::BIGINT AS n_empty, count(*) AS n_values,
       first(exif_value ORDER BY n DESC, exif_value) AS top_value, max(n) AS top_n
FROM (SELECT exif_key, exif_value, count(*) AS n FROM record_exif GROUP BY ALL)
GROUP BY exif_key
