WITH named AS (
    SELECT *, string_split(file_name, '/')[-1] AS name, contains(ltrim(name, '.'), '.') AS has_extension
    FROM image_files
), keyed AS (
    SELECT file_name,
           CASE WHEN has_extension THEN regexp_replace(name, '\.[^.]*$', '') ELSE name END AS image_id,
           CASE WHEN has_extension THEN lower(string_split(name, '.')[-1]) END AS extension,
           regexp_matches(lower(file_name), '\.(png|jpg|jpeg)$') AS taggable,
           octet_length(file_bytes) AS n_bytes, sha256(file_bytes) AS sha256
    FROM named
)
SELECT *, count(*) OVER (PARTITION BY image_id) AS n_same_id FROM keyed
